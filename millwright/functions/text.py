"""Normalize manually entered text for storage and comparison."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
)

# Every character with Unicode's White_Space property. Spark's built-in `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Matches any whitespace run except a single ASCII space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE = f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Normalize text for storage: trim whitespace and convert empty strings to null."""
    return nullif(trim_whitespace(text), lit(""))


def is_blank(*texts: Column | str) -> Column:
    """Return whether all of `texts` are null, empty or whitespace-only. Never null."""
    return ~concat_ws("", *texts).rlike(f"[^{WHITE_SPACE}]")


def normalize_whitespace(text: Column | str) -> Column:
    """Trim `text` and collapse each internal whitespace run to a single space."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def fold_case(text: Column | str) -> Column:
    """Case-fold `text` for case-insensitive comparison, so that ß matches SS."""
    # Lowercasing alone would turn ẞ into ß, and Σ into ς at the end of a word.
    upper = replace(replace(F.upper(text), lit("ẞ"), lit("ss")), lit("Σ"), lit("σ"))
    return lower(upper)


def folded(text: Column | str) -> Column:
    """Normalize whitespace and case for comparison. Null becomes an empty string, and accents are preserved."""
    return coalesce(fold_case(normalize_whitespace(text)), lit(""))


def is_one_of(text: Column, allowed: Iterable[str]) -> Column:
    """Return whether `text` exactly matches a value in `allowed`; false for null."""
    return text.isin(*allowed).eqNullSafe(True)
