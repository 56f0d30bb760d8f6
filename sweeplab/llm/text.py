"""What a word is, as Spark expressions and for code that runs inside tasks.

A word is a maximal run of characters other than the space and the control
characters tab to carriage return.  ``bytes.split()`` cuts at exactly these
six bytes, and ``bytes.lower()`` changes only A-Z, so Python tasks and the
expressions here agree on every text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"


def whole(text: Column | str) -> Column:
    """The text, with null read as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit(""))


def words(text: Column | str) -> Column:
    """Array of the text's words; empty for null."""
    return F.filter(F.split(whole(text), GAP), lambda w: w != "")


def word_count(text: Column | str) -> Column:
    """Number of words: pieces between gaps, less the empty ones at either end."""
    value = whole(text)
    gaps = [" ", "\t", "\n", "\x0b", "\f", "\r"]
    empty_first = ((value == "") | F.substring(value, 1, 1).isin(gaps)).cast("long")
    empty_last = F.substring(value, -1, 1).isin(gaps).cast("long")
    return F.size(F.split(value, GAP)) - empty_first - empty_last


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words with A-Z in lower case, for code inside tasks."""
    return (text or "").encode("utf-8", "replace").lower().split()
