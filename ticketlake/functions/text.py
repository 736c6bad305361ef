"""String expressions that reproduce the service's web-form semantics.

The forms were validated in JavaScript and searched with SQLite ``LIKE``;
these helpers give the same answers as Spark column expressions, so they run
inside whole-stage code generation rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space as String.prototype.trim sees it: TAB, LF, VT, FF,
# CR, SPACE, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE
# SEPARATOR, PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL
# SPACE, IDEOGRAPHIC SPACE and ZERO WIDTH NO-BREAK SPACE (U+FEFF).  U+200B
# ZERO WIDTH SPACE and U+0085 NEXT LINE are not white space.  The class is
# valid in both Java and RE2 regular expressions.
JS_WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{20}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
)
JS_WHITESPACE_CHARS = (
    "\t\n\x0b\f\r\x20\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# \A and \z anchor at the true ends of the text; Java's $ would also match
# before a final line terminator such as U+0085.
_TRIM_PATTERN = rf"\A{JS_WHITESPACE_CLASS}+|{JS_WHITESPACE_CLASS}+\z"

_UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def js_trim(col: Column | str) -> Column:
    """Trim leading and trailing JavaScript white space; NULL stays NULL."""
    return F.regexp_replace(_c(col), _TRIM_PATTERN, "")


def js_trim_py(value: str | None) -> str | None:
    """The same trim for a request parameter held on the client side."""
    if value is None:
        return None
    return value.strip(JS_WHITESPACE_CHARS)


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units, as JavaScript counts it (an emoji is 2)."""
    return F.shiftright(F.octet_length(F.encode(_c(col), "UTF-16LE")), 1)


def ascii_lower(col: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is unchanged."""
    return F.translate(_c(col), _UPPER_ASCII, _LOWER_ASCII)


def ascii_lower_py(value: str) -> str:
    return value.translate(str.maketrans(_UPPER_ASCII, _LOWER_ASCII))


def sqlite_contains(col: Column | str, term: str) -> Column:
    """``col LIKE '%term%'`` with SQLite's default rules.

    ASCII letters compare without case, every other character exactly; ``%``
    and ``_`` inside the term stay wildcards and there is no escape
    character, so a backslash matches itself.
    """
    pattern = "%" + ascii_lower_py(term).replace("\\", "\\\\") + "%"
    return ascii_lower(col).like(pattern)


def capitalize_first(col: Column | str) -> Column:
    """Upper-case only the first character; NULL gives empty text."""
    c = F.coalesce(_c(col), F.lit(""))
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2147483647))


def js_parse_int(col: Column | str) -> Column:
    """``parseInt(s, 10)``: optional leading white space, optional sign, digits.

    Returns NULL when there are no leading digits or the value does not fit an
    INT (such a value is outside every range the jobs accept anyway).
    """
    digits = F.regexp_extract(_c(col), rf"\A{JS_WHITESPACE_CLASS}*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def is_blank(col: Column | str) -> Column:
    """NULL or empty after a JavaScript trim."""
    t = js_trim(col)
    return t.isNull() | (t == "")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
