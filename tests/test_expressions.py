"""Column expressions against the web-form rules they reproduce, on small
rows built here (the texts are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from ticketlake.functions import scoring as S
from ticketlake.functions.text import (
    capitalize_first,
    js_parse_int,
    js_trim,
    js_trim_py,
    sqlite_contains,
    utf16_length,
)


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr(F.col("s")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, trimmed",
    [
        ("  vpn ", "vpn"),
        ("\t\tciao\n", "ciao"),
        ("\u00a0\u3000testo\ufeff", "testo"),
        ("\u200bzero", "\u200bzero"),
        ("fine\u0085", "fine\u0085"),
        ("", ""),
        (None, None),
    ],
)
def test_js_trim(spark, raw, trimmed):
    assert one(spark, raw, js_trim) == trimmed
    assert js_trim_py(raw) == trimmed


@pytest.mark.parametrize("raw, n", [("abc", 3), ("😀" * 51, 102), ("è", 1), ("", 0)])
def test_utf16_length(spark, raw, n):
    assert one(spark, raw, utf16_length) == n


@pytest.mark.parametrize(
    "title, term, hit",
    [
        ("Problema VPN aziendale", "vpn", True),
        ("problema vpn", "VPN", True),
        ("sconto 50% ora", "%", True),
        ("a_b", "_", True),
        ("percorso C:\\dati", "\\", True),
        ("Èrrore grave", "è", False),
        ("errore", "È", False),
    ],
)
def test_sqlite_contains(spark, title, term, hit):
    assert one(spark, title, lambda c: sqlite_contains(c, term)) is hit


@pytest.mark.parametrize(
    "raw, n", [("4.7", 4), (" 5", 5), ("abc", None), ("", None), (None, None), ("0", 0), ("6", 6), ("-3x", -3)]
)
def test_js_parse_int(spark, raw, n):
    assert one(spark, raw, js_parse_int) == n


@pytest.mark.parametrize("raw, cap", [("in_corso", "In_corso"), ("", ""), (None, ""), ("alta priorità", "Alta priorità")])
def test_capitalize_first(spark, raw, cap):
    assert one(spark, raw, capitalize_first) == cap


def test_pct_and_bands(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (0, 0), (39, 100), (40, 100), (74, 100), (75, 100)], "a long, b long")
    rows = df.select(S.pct("a", "b").alias("p"), S.rate_band(S.pct("a", "b")).alias("band")).collect()
    # 29 / 200 * 100 is 14.499999... in doubles, so it rounds to 14.
    assert [r.p for r in rows] == [14, 33, 0, 39, 40, 74, 75]
    assert [r.band for r in rows] == ["critical", "critical", "critical", "critical", "normal", "normal", "good"]


def test_round1_is_exact_half_up(spark):
    # 87 / 20 = 4.35 exactly: half up gives 4.4; 9 / 2 = 4.5 stays 4.5.
    df = spark.createDataFrame([(87, 20), (9, 2), (0, 0), (13, 3)], "s long, n long")
    got = [r.v for r in df.select(S.round1_of_ratio("s", "n").alias("v")).collect()]
    assert got == [4.4, 4.5, None, 4.3]


def test_stars(spark):
    df = spark.createDataFrame([(4.5,), (None,), (2.4,)], "m double")
    got = [r.s for r in df.select(S.stars("m").alias("s")).collect()]
    assert got == [[True] * 5, None, [True, True, False, False, False]]
