"""Text cleanup and extraction, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galena.functions.columns import as_col


# The characters Python's str.strip() removes: every code point whose
# str.isspace() is true (tabs, line breaks, separators, no-break spaces).
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def strip_ws(column) -> Column:
    """Remove leading and trailing white space of any kind, like Python's
    ``str.strip()``; ``trim`` only removes spaces. A character-set trim, not a
    regular expression."""
    return F.btrim(as_col(column), F.lit(WHITESPACE))


def text_or_empty(column) -> Column:
    """Stripped text with NULL read as empty."""
    return strip_ws(F.coalesce(as_col(column), F.lit("")))


def first_integer(column) -> Column:
    """The first run of decimal digits as an int, else NULL."""
    digits = F.regexp_extract(as_col(column), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def split_part(column, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) part of ``column`` split on the literal
    ``sep``; NULL when there are fewer parts."""
    return F.get(F.split(as_col(column), _quote(sep)), index)


def split_list(column, sep: str = ",") -> Column:
    """A comma-packed list as an array of stripped, non-empty items."""
    items = F.transform(F.split(F.coalesce(as_col(column), F.lit("")), _quote(sep)), strip_ws)
    return F.filter(items, lambda x: x != "")


def fold_name(column) -> Column:
    """Comparison key that ignores case and accents: the name in the
    ``UNICODE_CI_AI`` collation. Equal keys mean equal names under that
    collation; grouping and joining on the key use the collation's rules."""
    return F.collate(as_col(column), "UNICODE_CI_AI")


def city_label(address) -> Column:
    """``street, city, ST zip`` to ``city  (ST)``: the second comma part
    stripped, two spaces, and the state code in parentheses."""
    addr = as_col(address)
    city = strip_ws(split_part(addr, ",", 1))
    state = split_part(split_part(addr, ",", 2), " ", 1)
    return F.concat(city, F.lit("  ("), state, F.lit(")"))


def starts_with_null_safe(column, prefix: str) -> Column:
    """True when the text starts with ``prefix``; False (not NULL) for NULL."""
    return F.coalesce(F.substring(as_col(column), 1, len(prefix)) == prefix, F.lit(False))


def _quote(sep: str) -> str:
    import re
    return re.escape(sep)
