"""Classifiers, encoding, licences, mixing and page extraction. All texts are made up."""

import random
import time

import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ticketlake.llm.labelled import slices, training_sample
from ticketlake.llm.language import fit_language, predict_language
from ticketlake.llm.licences import find_licences
from ticketlake.llm.mixing import mix_sources
from ticketlake.llm.pieces import PieceCodec, encode_pieces, read_model
from ticketlake.llm.quality import fit_quality, score_quality
from ticketlake.llm.toxicity import fit_toxicity, score_toxicity
from ticketlake.llm.wrappers import extract_pages, extract_text, parse_page

SCHEMA = "doc_id long, text string, source string, size string"
EN = "the of and to in is that for it was on are as with they be at one have this from or had by".split()
IT = "il di che la e per un una sono del della con non si da come anche più questo nella gli alla".split()


def prose(vocabulary, seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(vocabulary) for _ in range(n))


def docs(spark, texts):
    rows = [(i, t, "s", "extra") for i, t in enumerate([*texts, None, "", "!", "é" * 100_000])]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_and_toxicity(spark):
    good = [prose(EN, i) for i in range(80)]
    bad = [prose([w.upper() + "$$" for w in EN], i) for i in range(80)]
    model = fit_quality(pd.DataFrame({"text": good[:60] + bad[:60], "label": [1] * 60 + [0] * 60, "weight": 1.0}))
    rows = score_quality(docs(spark, good[60:] + bad[60:]), model).orderBy("doc_id").collect()
    assert len(rows) == 44 and all(0 <= r.quality_score <= 1 and r["size"] == "extra" for r in rows)
    assert min(r.quality_score for r in rows[:20]) > 0.5 > max(r.quality_score for r in rows[20:40])

    rude = [f"{t} blockhead {t}" for t in good]
    model = fit_toxicity(pd.DataFrame({"text": good[:60] + rude[:60], "label": [0] * 60 + [1] * 60}))
    rows = score_toxicity(docs(spark, good[60:] + rude[60:]), model).orderBy("doc_id").collect()
    assert max(r.toxicity_score for r in rows[:20]) < 0.5 < min(r.toxicity_score for r in rows[20:40])
    for fit in (fit_quality, fit_toxicity):
        fit(pd.DataFrame({"text": good[:3], "label": [1] * 3, "weight": 1.0}))


def test_scores_replace_columns_of_their_name(spark):
    rows = spark.createDataFrame([("some text", 7.0)], "text string, quality_score double").withColumns(
        {c: F.lit("old") for c in ("toxicity_score", "lang_pred", "token_ids", "restored")}
    )
    sample = pd.DataFrame({"text": ["a b", "c d"], "label": [1, 1], "weight": 1.0})
    rows = score_quality(rows, fit_quality(sample))
    rows = score_toxicity(rows, fit_toxicity(sample))
    rows = encode_pieces(predict_language(rows, fit_language(sample.assign(label="en"))), read_model())
    found = rows.first()
    assert len(rows.columns) == len(set(rows.columns)) == 7
    assert found.quality_score < 1 and found.toxicity_score < 1 and found.lang_pred == "en" and found.restored is True


def test_training_sample(spark):
    rows = [(i, f"{i} " + "x" * 50 * (i % 3) + " end", f"l{i % 250}" if i % 2 else "hot") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = training_sample(docs, docs, "lang", F.lit(True), 10, slices("text", 4, 8))
    sizes = docs.groupBy("lang").count().toPandas().set_index("lang")["count"]
    assert dict(found.groupby("label").size()) == dict(sizes.clip(upper=10))
    assert (abs(found.groupby("label").weight.sum() - sizes) < 1e-6).all()
    assert found.text.str.len().max() <= 35 and found.text.str.endswith("end").all()
    assert training_sample(docs.limit(0), docs, "lang", F.lit(True), 10).empty


def test_language_of_short_texts(spark):
    sample = pd.DataFrame({"text": EN * 20 + IT * 20, "label": ["en"] * 20 * len(EN) + ["it"] * 20 * len(IT)})
    new = ["with they", "questo nella", "this that", "della anche"]
    rows = predict_language(docs(spark, new), fit_language(sample, batch=32)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:4]] == ["en", "it", "en", "it"]


def test_language(spark):
    sample = pd.DataFrame({"text": [prose(v, i) for v in (EN, IT) for i in range(80)], "label": ["en"] * 80 + ["it"] * 80})
    new = [prose(v, 1000 + i) for v in (EN, IT) for i in range(15)]
    rows = predict_language(docs(spark, new), fit_language(sample, batch=32)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:30]] == ["en"] * 15 + ["it"] * 15
    assert [(r.lang_pred, r.lang_score) for r in rows[30:33]] == [("und", 0.0)] * 3 and rows[33].lang_pred != "und"


def test_pieces_equal_the_library_and_round_trip(spark):
    codec, library = PieceCodec(read_model()), sentencepiece.SentencePieceProcessor(model_proto=read_model())
    parts = ["the", "Hello", "  ", "\n", "é", "中文", "🙂", "12345", "aaaaaaaa", "x" * 90, "İ", "\r\n", "unbelievable"]
    rng = random.Random(1)
    texts = ["", *("".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(30))) for _ in range(300))]
    for text in texts:
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text) and codec.decode(ids) == text
    rows = encode_pieces(docs(spark, texts[:5] + ["a ▁ b"]), read_model()).orderBy("doc_id").collect()
    assert [r.restored for r in rows] == [True] * 5 + [False] + [True] * 4
    assert rows[6].token_ids is None and rows[7].token_ids == [] and len(rows[9].token_ids) >= 10_000


def test_words_side_by_side_equal_the_stream():
    rng = random.Random(2)
    words = ["▁" + "".join(rng.choice("abcdeé中🙂tion") for _ in range(rng.randrange(1, 60))) for _ in range(400)]
    for by_rank in (True, False):
        codec = PieceCodec(read_model(), by_rank)
        found = codec.encode_all([w[1:] for w in words])
        assert [f.tolist() for f in found] == [list(codec.stream([w])) for w in words]


def test_stream_finds_the_best_scores():
    codec = PieceCodec(read_model(), by_rank=False)
    codec.id_of = {"a": 0, "b": 1, "ab": 2, "ba": 3, "aba": 4}
    codec.endings = {p[i:]: -1 for p in codec.id_of for i in range(len(p))} | codec.id_of
    codec.longest, codec.scores = 3, [-2.0, -2.5, -3.0, -2.2, -4.1]

    def best(text):
        return max(((codec.scores[i] + best(text[len(p):]) for p, i in codec.id_of.items() if text.startswith(p))), default=0.0)

    for seed in range(30):
        text = "".join(random.Random(seed).choice("ab") for _ in range(14))
        assert sum(codec.scores[i] for i in codec.stream([text[:5], text[5:]])) == pytest.approx(best(text))


def test_licences(spark):
    texts = [
        "Some code.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "MIT is a university.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ]
    rows = find_licences(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == [["MIT"], ["Apache-2.0"], [], [], [], [], [], []]
    assert rows[3].licence_sentences == ["mit-keep-notice"]


def test_licence_texts_as_they_are_usually_set(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    bsd_2 = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
"""
    bsd_3 = bsd_2 + """ * 3. Neither the name of the copyright holder nor the names of its contributors
 *    may be used to endorse or promote products derived from this software without
 *    specific prior written permission.
"""
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."
    cases = [
        (mit, ["MIT"]), (bsd_2, ["BSD-2-Clause"]), (bsd_3, ["BSD-3-Clause"]), (bsd_3 + bsd_2, ["BSD-3-Clause", "BSD-2-Clause"]),
        (gnu.format(""), ["GPL-3.0"]), (gnu.format("Lesser "), ["LGPL-3.0"]), (gnu.format("Affero "), ["AGPL-3.0"]),
        (isc, ["ISC"]), (mpl, ["MPL-2.0"]), ("This project is licensed under the MIT License.", ["MIT"]),
        ("This project is not licensed under the MIT License.", []),
    ]
    rows = find_licences(docs(spark, [text for text, _ in cases])).orderBy("doc_id").collect()
    assert [r.licences for r in rows[: len(cases)]] == [licences for _, licences in cases]


def test_mixing(spark):
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), "abcd"[min(i % 5, 3)], "x") for i in range(2000)]
    rows += [(9000, None, None, None), (9001, "null source", None, None), (9002, "", "a", None)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == len(rows) and (found.taken <= 2 * found["size"]).all()
    total = found.groupby(found.source.fillna("-")).agg(target=("target", "first"), taken=("taken", "sum"))
    assert total.target.sum() == pytest.approx(1.5 * found["size"].sum())
    assert (abs(total.taken - total.target) <= 14).all()
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).toPandas()
    assert dict(zip(found.doc_id, found.taken)) == dict(zip(again.doc_id, again.taken))
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mixing_leaves_texts_where_they_are(spark):
    rows = [(i, f"text {i}", "abcd"[i % 4], None) for i in range(8000)]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    # Room for a table of sources, not for one of documents.
    spark.conf.set(threshold, "20000")
    try:
        plan = mix_sources(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "hashpartitioning" not in plan


def test_page_text(spark):
    def page(i, extra=""):
        story = "".join(f"<p>Story {i} part {j} &amp; <b>mo</b>re<br>text" for j in range(i % 3 + 1))
        return (
            f"<html><head><title>T{i}</title><script>var a='<p>';</script></head><body><div class=menu><a>Home</a></div>"
            f"<div id=content><h2>Title {i}</h2>{story}<div class='comments'><p>Nice {i}!</p></div></div>{extra}"
            f"<div class='page-footer'>© 2026</div></body></html>"
        )

    rows = [(i, f"http://a.example/{i}", page(i, "<form>Search</form>" if i % 2 else "")) for i in range(12)]
    rows += [(20, None, None), (21, "http://b.example/", ""), (22, None, "plain words"), (23, "http://a.example/x", "<p>odd")]
    found = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(12):
        parts = " ".join(f"Story {i} part {j} & more text" for j in range(i % 3 + 1))
        assert found[i].text == f"Title {i} {parts}" and found[i].n_chars == len(found[i].text)
    assert [found[i].text for i in (20, 21, 22, 23)] == ["", "", "plain words", "odd"]


def test_page_text_beside_the_largest_section(spark):
    def page(i):
        return (
            f"<body><div><ul><li>Home<li>About</ul></div><div class=post><h1>Title {i}</h1><div class=lead>Lead {i}</div>"
            f"<div class=entry>{f'Entry {i} ' * 20}</div></div><div>All rights reserved</div></body>"
        )

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(6)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i} Lead {i}" + f" Entry {i}" * 20 for i in range(6)}


def test_page_text_with_ids_of_their_own(spark):
    def page(i):
        return (
            f"<body><div id='top-{i}'><ul><li>Home<li>About</ul></div><div id='post-{i}' class='entry n{i}'><h1>Title {i}</h1>"
            f"<p>{f'Entry {i} ' * 20}</p></div><div id='end-{i}'>All rights reserved</div></body>"
        )

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(30)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}" + f" Entry {i}" * 20 for i in range(30)}


@pytest.mark.parametrize("broken", ["<a ", "<a", "<a x='", "<!", "<p title=\"", "</a '\""])
def test_broken_tags_take_no_longer(broken):
    started = time.monotonic()
    parse_page("<p>Story</p>" + broken * (1_000_000 // len(broken)))
    assert time.monotonic() - started < 10


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><p>{}</p><div class=sidebar>Links</div></body>",
        "<body><div class='content no-sidebar'><p>{}</p></div><div class=sidebar>Links</div></body>",
        "<body><article class='post comment-open'><p>{}</p></article><div class=comments>Nice</div></body>",
        "<body><div class='widget text'><p>{}</p></div><div class=sidebar>Links</div></body>",
        "<div>" * 150 + "<script>var a;</script><nav><div>Menu</div>Home</nav><p>{}</p>" + "</div>" * 150,
    ],
)
def test_page_text_within_elements_that_look_like_asides(page):
    story = "A story of some length"
    assert extract_text(page.format(story), None) == story
