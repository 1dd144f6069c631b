"""Column expressions for cleaning free text. All run inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE_CLASS = r"[ \t\n\r\f\x0B]"

MISSING_LABEL = "<missing>"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (``trim`` alone keeps tabs and newlines)."""
    return F.regexp_replace(col_of(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def squeeze_ws(c: str | Column) -> Column:
    """Strip, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), rf"{WHITESPACE_CLASS}+", " ")


def blank_to_null(c: str | Column) -> Column:
    """Stripped text, with an empty result as NULL."""
    s = strip_ws(c)
    return F.when(s != "", s)


def label_missing(c: str | Column, label: str = MISSING_LABEL) -> Column:
    """Text of the value, with NULL shown as ``label`` so it forms its own group."""
    return F.coalesce(col_of(c).cast("string"), F.lit(label))


def map_lookup(c: Column, mapping: dict[str, str]) -> Column:
    """Look ``c`` up in a literal map; NULL when absent. Stays a native expression."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def whole_word_any(c: Column, words: list[str]) -> Column:
    """True when ``c`` contains one of ``words`` bounded by non-word characters or the ends.

    Word characters are Unicode letters, digits and underscore.
    """
    alternatives = "|".join(words)
    return c.rlike(rf"(^|[^\p{{L}}\p{{N}}_])({alternatives})([^\p{{L}}\p{{N}}_]|$)")


def contains_any(c: Column, parts: list[str]) -> Column:
    out = F.lit(False)
    for p in parts:
        out = out | c.contains(p)
    return out
