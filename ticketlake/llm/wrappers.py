"""Main text of web pages by wrappers inferred per host.

Pages of one host come from few templates.  A wrapper is a regular expression
without alternatives over the tags of such pages: elements in order, each of
them once, optional or repeated, with constant text or a text slot.  It is
inferred by aligning the pages of a host one after the other.  Where the
expression and a page disagree, an element that only one of them has becomes
optional, neighbours of the same kind become a repeated group, and differing
text becomes a slot.  Wrappers of parts of a host align in the same way, so
every page takes part, wherever it is stored.

The main text then lies around the innermost section that holds most of what
differs between pages.  What differs beside that section belongs to it as well,
unless an article or main element says where the main text ends.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ticketlake.llm.arrays import with_field
from ticketlake.llm.frames import packed, unpacked

#: Elements that never hold main text.
ASIDE_TAGS = frozenset(
    "nav header footer aside form script style noscript template button select textarea iframe svg head title".split()
)
#: Words in a class, id or role that mark menus, adverts, notices, comments and the like.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that are no asides whatever their class says, and names that tell the state of a page, not what a part is.
NEVER_ASIDE = frozenset("html body main article".split())
STATE_NAME = re.compile(r"(?:has|no|with|without)[-_].*|.*[-_](?:open|closed|enabled|disabled)")
#: Elements without content or end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW_TAGS = frozenset("script style textarea title".split())
#: Elements that run on within a line of text; all others begin a new block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
#: Sections that a page's main text can be looked for in.
SECTION_TAGS = frozenset("html body main article section div table tbody tr td center".split())
#: An open element that the start of another one ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"},
}
#: Share of a section's differing text from which one part of it stands for all.
MOST = 0.6
#: Elements deeper than this are read as part of the one at this depth.
DEEPEST = 100

#: A tag without an end stops at the next one, so broken pages take no longer than others.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL
)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@dataclass
class Element:
    tag: str
    name: str
    aside: bool
    parts: list["Element | str"] = field(default_factory=list)


def _is_aside(tag: str, names: str) -> bool:
    if tag in ASIDE_TAGS or tag in NEVER_ASIDE:
        return tag in ASIDE_TAGS
    kinds = " ".join(n for n in names.split() if not STATE_NAME.fullmatch(n))
    return not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", kinds))


def _name(tag: str, names: list[tuple[str, str]]) -> str:
    """What pages call an element alike: numbers and all but the first word of an id differ from page to page."""
    words = [re.split(r"[^a-z]", v, maxsplit=1)[0] if kind == "id" else re.sub(r"\d+", "", v) for kind, v in names]
    return " ".join(" ".join([tag, *words]).split())


@lru_cache(maxsize=1 << 12)
def _read_names(tag: str, attributes: str) -> tuple[str, bool]:
    """Name of an element, and whether it is an aside; most tags of a site are repeated."""
    names = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in _NAMES.findall(attributes)]
    return _name(tag, names), _is_aside(tag, " ".join(v for _, v in names))


def parse_page(page: str) -> Element:
    """Elements and texts of a page; broken nesting is mended the way browsers do."""
    root = Element("", "", False)
    stack, at, raw = [root], 0, ""
    for found in _MARKUP.finditer(page):
        if raw and not (found[1] and found[2].lower() == raw):
            continue
        raw = ""
        if found.start() > at:
            stack[-1].parts.append(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    if depth >= DEEPEST and tag not in INLINE_TAGS:
                        stack[-1].parts.append(" ")
                    break
            continue
        if tag not in INLINE_TAGS and tag not in VOID_TAGS:
            # A block ends an open paragraph, and some elements end their like.
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p" or tag in ENDED_BY.get(stack[depth].tag, ()):
                    del stack[depth:]
                    break
                if stack[depth].tag not in INLINE_TAGS:
                    break
        read = _read_names if len(found[3]) <= 200 else _read_names.__wrapped__
        element = Element(tag, *read(tag, found[3]))
        holder = stack[-1]
        if len(stack) >= DEEPEST and tag not in VOID_TAGS and (holder.aside or not element.aside):
            # Too deep for an element of its own: what it holds goes to the one around it.
            element.aside, element.parts = holder.aside, holder.parts
            if tag not in INLINE_TAGS:
                holder.parts.append(" ")
        else:
            holder.parts.append(element)
        if tag not in VOID_TAGS and not found[3].endswith("/"):
            stack.append(element)
            raw = tag if tag in RAW_TAGS else ""
    if at < len(page) and not raw:
        stack[-1].parts.append(page[at:])
    return root


# A wrapper is a dictionary, so that it travels as JSON: "name", "optional",
# "repeated", "text" (constant text, or null for a slot), "size" (characters
# of its own text over all pages), "whole" (hash of all text inside, or null if
# it differs), "seen" (elements it stands for) and "parts" (the wrappers inside,
# in order).


def _digest(parts: list[str]) -> str:
    return blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).hexdigest()


def wrapper_of(element: Element) -> dict:
    """The wrapper that a single page gives; elements that never hold main text take part without their content."""
    parts: list[dict] = []
    text = ""
    for part in element.parts if element.tag not in ASIDE_TAGS else ():
        if isinstance(part, str):
            text += " ".join(part.split())
        elif part.tag in INLINE_TAGS or part.tag in VOID_TAGS:
            text += " ".join(_text_of(part).split())
        elif parts and parts[-1]["name"] == part.name:
            new = wrapper_of(part)
            whole = _digest([parts[-1]["whole"], new["whole"]])
            parts[-1] = align(parts[-1], new) | {"repeated": True, "whole": whole, "seen": 1}
        else:
            parts.append(wrapper_of(part))
    short = text if len(text) <= 80 else _digest([text])
    return {
        "name": element.name, "aside": element.aside, "optional": False, "repeated": False,
        "text": short, "size": len(text), "whole": _digest([text, *(p["whole"] for p in parts)]), "seen": 1, "parts": parts,
    }


def align(one: dict, other: dict) -> dict:
    """The wrapper that matches whatever either of two wrappers of one name matches."""
    a, b = one["parts"], other["parts"]
    # Longest common subsequence of the names; the rest is optional.
    common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            same = a[i]["name"] == b[j]["name"]
            common[i][j] = common[i + 1][j + 1] + 1 if same else max(common[i + 1][j], common[i][j + 1])
    parts, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i]["name"] == b[j]["name"]:
            part, i, j = align(a[i], b[j]), i + 1, j + 1
        elif j == len(b) or (i < len(a) and common[i + 1][j] >= common[i][j + 1]):
            part, i = a[i] | {"optional": True}, i + 1
        else:
            part, j = b[j] | {"optional": True}, j + 1
        if parts and parts[-1]["name"] == part["name"]:
            seen = max(parts[-1]["seen"], part["seen"])
            parts[-1] = align(parts[-1], part) | {"repeated": True, "whole": None, "seen": seen}
        else:
            parts.append(part)
    return {
        "name": one["name"],
        "aside": one["aside"],
        "optional": one["optional"] or other["optional"],
        "repeated": one["repeated"] or other["repeated"],
        "text": one["text"] if one["text"] == other["text"] else None,
        "size": one["size"] + other["size"],
        "whole": one["whole"] if one["whole"] == other["whole"] else None,
        "seen": one["seen"] + other["seen"],
        "parts": parts,
    }


def _mass(wrapper: dict, constant: bool, asides: bool = False) -> int:
    """Characters in text that differs, or in all text, outside asides or with them; what one page alone has differs."""
    if (wrapper["aside"] and not asides) or not (constant or wrapper["whole"] is None or wrapper["seen"] == 1):
        return 0
    own = wrapper["size"] if constant or wrapper["text"] is None or wrapper["repeated"] or wrapper["seen"] == 1 else 0
    return own + sum(_mass(p, constant, asides) for p in wrapper["parts"])


def clear_asides(wrapper: dict) -> list[str]:
    """Names of elements that look like asides but hold most of the text; they are asides no longer."""
    constant = wrapper["seen"] == 1 or _mass(wrapper, False, True) == 0
    total, cleared, inside = _mass(wrapper, constant, True), [], [wrapper]
    for part in inside:
        if part["aside"] and total and _mass(part, constant, True) >= MOST * total:
            part["aside"] = False
            cleared.append(part["name"])
        inside += part["parts"]
    return cleared


def page_plan(wrapper: dict) -> dict:
    """What :func:`extract_text` needs to know of a wrapper."""
    return {"cleared": clear_asides(wrapper), "way": main_section(wrapper)}


def main_section(wrapper: dict) -> list[dict]:
    """Steps that lead from the page to its main text.

    A step has the ``name`` of the next element, the names of those ``beside``
    it that hold main text too, and whether the text between them (``own``) does.
    """
    # Pages that are all alike have no slots; then all text counts.
    constant = wrapper["seen"] == 1 or _mass(wrapper, False) == 0
    way = []
    while wrapper["name"].partition(" ")[0] not in ("article", "main"):
        total = _mass(wrapper, constant)
        names = [p["name"] for p in wrapper["parts"]]
        inner = [
            p
            for p in wrapper["parts"]
            if p["name"].partition(" ")[0] in SECTION_TAGS
            and not p["repeated"]
            and names.count(p["name"]) == 1
            and total
            and _mass(p, constant) >= MOST * total
        ]
        if not inner:
            return way
        beside = [p["name"] for p in wrapper["parts"] if p is not inner[0] and _mass(p, constant)]
        way.append({"name": inner[0]["name"], "beside": beside, "own": constant or wrapper["text"] is None})
        wrapper = inner[0]
    return [step | {"beside": [], "own": False} for step in way]


def _text_of(element: Element) -> str:
    """Decoded text of an element without its asides; blocks are parted by a space."""
    if element.aside:
        return " "
    inside = "".join(html.unescape(p) if isinstance(p, str) else _text_of(p) for p in element.parts)
    return inside if element.tag in INLINE_TAGS else f" {inside} "


def _text_along(section: Element, way: list[dict]) -> str | None:
    """Text that the steps of ``way`` lead to; nothing if the section lacks one of them."""
    if not way:
        return _text_of(section)
    step, inner, found = way[0], None, []
    for part in section.parts:
        if isinstance(part, str) or part.tag in INLINE_TAGS or part.tag in VOID_TAGS:
            if step["own"]:
                found.append(html.unescape(part) if isinstance(part, str) else _text_of(part))
        elif inner is None and part.name == step["name"]:
            inner = _text_along(part, way[1:])
            if inner is None:
                return None
            found.append(inner)
        elif part.name in step["beside"]:
            found.append(_text_of(part))
    return None if inner is None else f" {''.join(found)} "


def _planned_text(page: str, plan: dict | None) -> str | None:
    root = parse_page(page)
    plan = plan or page_plan(wrapper_of(root))
    inside = [root] if plan["cleared"] else []
    for element in inside:
        element.aside = element.aside and element.name not in plan["cleared"]
        inside += [p for p in element.parts if isinstance(p, Element)]
    return _text_along(root, plan["way"])


def extract_text(page: str | None, plan: dict | None) -> str:
    """Main text of a page: that which the plan of its host leads to, or where the page alone suggests it."""
    if not page:
        return ""
    text = _planned_text(page, plan)
    if text is None:
        text = _planned_text(page, None)
    return " ".join((text or "").split())


def infer_sections(pages: DataFrame) -> DataFrame:
    """``(host, plan)`` from every page of ``pages(host, html)``; ``plan`` is JSON."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict] = {}

        def sent() -> pa.RecordBatch:
            rows = [pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())]
            return pa.RecordBatch.from_arrays(rows, ["host", "wrapper"])

        for batch in batches:
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                if page:
                    new = wrapper_of(parse_page(page))
                    found[host] = align(found[host], new) if host in found else new
            if len(found) > 1000:
                yield sent()
                found.clear()
        if found:
            yield sent()

    def merge(rows: pa.Table) -> pa.Table:
        wrappers = map(json.loads, rows["wrapper"].to_pylist())
        merged = next(wrappers)
        for other in wrappers:
            merged = align(merged, other)
        return rows.slice(0, 1).set_column(
            rows.schema.get_field_index("wrapper"), "wrapper", pa.array([json.dumps(merged)], pa.string())
        )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = [json.dumps(page_plan(json.loads(w))) for w in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(plans, pa.string())], ["host", "plan"])

    # A host whose pages lie in very many tasks is merged in two steps.
    parts = pages.mapInArrow(infer, "host string, wrapper string").withColumn("part", F.spark_partition_id() % 64)
    parts = parts.groupBy("host", "part").applyInArrow(merge, "host string, wrapper string, part int")
    merged = parts.groupBy("host").applyInArrow(merge, "host string, wrapper string, part int")
    return merged.select("host", "wrapper").mapInArrow(choose, "host string, plan string")


def extract_pages(pages: DataFrame) -> DataFrame:
    """All rows of ``pages(url, html, ...)`` plus ``text`` and ``n_chars``.

    A null or empty page has an empty text.  Pages without a URL share one
    wrapper, as if they came from one host.
    """
    host = F.lower(F.coalesce(F.regexp_extract("row.url", r"^[^:/?#]+://([^/?#]*)", 1), F.lit("")))
    rows = packed(pages).withColumn("host", host)
    sections = infer_sections(rows.select("host", F.col("row.html").alias("html")))
    joined = rows.join(sections, "host", "left").select("row", "plan")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html_of = batch.column(0).field("html").to_pylist()
            plans = [plan and json.loads(plan) for plan in batch.column(1).to_pylist()]
            texts = [extract_text(page, plan) for page, plan in zip(html_of, plans)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["row", "plan", "text"])

    found = joined.mapInArrow(extract, with_field(joined.schema, "text", StringType()))
    return unpacked(found, {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", "text", "n_chars")
