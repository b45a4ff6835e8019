"""Column expressions for text processing. A word is a run of characters other than space, tab, LF, VT, FF and CR."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``, even inside a higher-order function or a pushed-down filter."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.array_remove(F.split(null_to_empty(text), r"\s"), "")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Rejoining the lines restores the original text."""
    return F.split(null_to_empty(text), "\n")


def has_word(text: Column) -> Column:
    """Check whether text contains a non-whitespace character."""
    return text.rlike(r"\S")


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace from text."""
    return F.regexp_replace(null_to_empty(text), r"\s+", "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
