"""Licence notices, recognised sentence by sentence.

Known licence sentences are found by their words alone, so line breaks,
comment marks, punctuation and a subject in front of them don't matter.  What
remains of the text is the sequence of their names, and a licence is found
where the names of one of its rules follow each other in order, whatever
stands between them.  Everything is a row-wise expression, so a scan needs no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.frames import packed, unpacked

#: Licence sentences by name, as their words read in lower case.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-terms": "under the terms of the mit license",
    "mit-distributed": "distributed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction including "
    "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
    "of the software and to permit persons to whom the software is furnished to do so subject to the following "
    "conditions",
    "mit-keep-notice": "the above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the software",
    "apache-2-notice": "licensed under the apache license version 2 0",
    "apache-2-long": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "gpl-3-work": "this work is licensed under the gnu general public license version 3",
    "gpl-3-notice": "licensed under the gnu general public license version 3",
    "gpl-2-notice": "licensed under the gnu general public license version 2",
    "cc-by-nc-4-notice": "licensed under cc by nc 4 0",
    "cc-by-4-notice": "licensed under cc by 4 0",
    "cc-by-sa-4-notice": "licensed under cc by sa 4 0",
    "bsd-redistribution": "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions "
    "and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
    "and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the "
    "following acknowledgement",
    "bsd-endorsement": "may be used to endorse or promote products derived from this software without specific prior "
    "written permission",
    "bsd-no-endorsement": "may not be used to endorse or promote products derived from this software without specific "
    "prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-old-grant": "permission to use copy modify and distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-2-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-2-title": "mozilla public license version 2 0",
    "apache-2-title": "apache license version 2 0 january 2004",
} | {
    f"{name}-{kind}": words
    for name, title, version, date in (
        ("gpl-2", "general", "2", "june 1991"),
        ("gpl-3", "general", "3", "29 june 2007"),
        ("lgpl-2", "library general", "2", "june 1991"),
        ("lgpl-2-1", "lesser general", "2 1", "february 1999"),
        ("lgpl-3", "lesser general", "3", "29 june 2007"),
        ("agpl-3", "affero general", "3", "19 november 2007"),
    )
    for kind, words in (
        ("title", f"gnu {title} public license version {version} {date}"),
        ("terms", f"under the terms of the gnu {title} public license version {version}"),
        (
            "published",
            f"under the terms of the gnu {title} public license as published by the free software foundation "
            f"version {version} of the license",
        ),
        (
            "or-later",
            f"under the terms of the gnu {title} public license as published by the free software foundation "
            f"either version {version} of the license",
        ),
        ("licensed", f"licensed under the gnu {title} public license version {version}"),
    )
    if (name, kind) not in (("gpl-2", "licensed"), ("gpl-3", "licensed"))
}

#: Licences and the sentences that show them, in their order; one licence may have several rules.
RULES = (
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-terms",)),
    ("MIT", ("mit-distributed",)),
    ("MIT", ("mit-grant", "mit-keep-notice")),
    ("Apache-2.0", ("apache-2-notice",)),
    ("Apache-2.0", ("apache-2-long",)),
    ("GPL-3.0", ("gpl-3-work",)),
    ("GPL-3.0", ("gpl-3-notice",)),
    ("GPL-2.0", ("gpl-2-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-notice",)),
    ("CC-BY-4.0", ("cc-by-4-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-notice",)),
    ("BSD-4-Clause", ("bsd-redistribution", "bsd-source", "bsd-binary", "bsd-advertising")),
    ("BSD-3-Clause", ("bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-3-Clause", ("bsd-redistribution", "bsd-source", "bsd-binary", "bsd-no-endorsement")),
    ("BSD-2-Clause", ("bsd-redistribution", "bsd-source", "bsd-binary")),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("MPL-2.0", ("mpl-2-title",)),
    ("Apache-2.0", ("apache-2-title",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-old-grant",)),
) + tuple(
    (licence, (f"{name}-{kind}",))
    for licence, name in (
        ("GPL-2.0", "gpl-2"), ("GPL-3.0", "gpl-3"), ("LGPL-2.0", "lgpl-2"), ("LGPL-2.1", "lgpl-2-1"),
        ("LGPL-3.0", "lgpl-3"), ("AGPL-3.0", "agpl-3"),
    )
    for kind in ("title", "terms", "published", "or-later", "licensed")
    if f"{name}-{kind}" in SENTENCES
)


#: The BSD licences contain each other's text.  These sentences rule one out, up to where the next text begins.
BSD_START = "bsd-redistribution"
UNLESS = {
    "BSD-2-Clause": ("bsd-advertising", "bsd-endorsement", "bsd-no-endorsement"),
    "BSD-3-Clause": ("bsd-advertising",),
    "BSD-4-Clause": (),
}


def _pattern() -> str:
    """Expression for any known sentence, the longest first; anything but letters and digits parts its words."""
    gap = "[^a-zA-Z0-9]++"
    known = sorted(SENTENCES.values(), key=len, reverse=True)
    any_of = "|".join(words.replace("license", "licen[cs]e").replace(" ", gap) for words in known)
    return rf"(?i)(?<![a-z0-9])(?<!\b(?:not|never|longer)[^a-z0-9]{{1,4}})(?=[{''.join(sorted({w[0] for w in known}))}])(?:{any_of})(?![a-z0-9])"


def _sentence_names(text: Column) -> Column:
    """Names of the known licence sentences of a text, in order."""
    names = F.create_map(*[F.lit(x) for name, words in SENTENCES.items() for x in (words, name)])
    found = F.regexp_extract_all(text, F.lit(_pattern()), F.lit(0))
    words = F.transform(found, lambda s: F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))
    return F.transform(words, lambda s: F.element_at(names, F.regexp_replace(s, "licence", "license")))


def find_licences(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` plus ``licence_sentences`` and ``licences``.

    Both are lists, empty if nothing was found or the text is null or empty;
    ``licences`` names each licence once, in the order of the rules.
    """
    found = packed(docs).withColumn("names", _sentence_names(F.coalesce(F.col("row.text"), F.lit(""))))
    sequence = F.concat(F.lit(","), F.array_join("names", ","), F.lit(","))
    bsd_texts = F.split(sequence, f"(?<=,)(?={BSD_START},)")

    def shown(licence: str, rule: tuple[str, ...]) -> Column:
        if licence not in UNLESS:
            return sequence.rlike("," + ",(?:.*,)?".join(rule) + ",")
        fits, others = "^" + ",(?:.*,)?".join(rule) + ",", "|".join(UNLESS[licence]) or "(?!)"
        return F.exists(bsd_texts, lambda names: names.rlike(fits) & ~names.rlike(f",(?:{others}),"))

    licences = F.array(*[F.when(shown(licence, rule), F.lit(licence)) for licence, rule in RULES])
    return unpacked(
        found,
        {
            "licence_sentences": F.col("names"),
            "licences": F.when(F.size("names") > 0, F.array_distinct(F.array_compact(licences))).otherwise(
                F.array().cast("array<string>")
            ),
        },
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every whole document names."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_licences(docs).select("doc_id", "licences", "licence_sentences")
