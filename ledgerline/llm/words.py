"""How this package splits text: words are runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space as a Java and Python character class body: space, and tab to carriage return.
SPACE = r"\x20\x09-\x0D"


def whole_text(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_array(text: Column | str) -> Column:
    """The words of a text in order; an empty array for null, empty or blank text."""
    return F.array_remove(F.split(whole_text(text), f"[{SPACE}]+"), "")
