"""String column expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, nullif, split, translate

from footfall.functions.columns import ColumnOrName

# Space, tab, line feed, carriage return and form feed.
WORD_DELIMITERS = " \t\n\r\f"


def words(text: ColumnOrName) -> Column:
    """Split text into words, preserving order, case and punctuation."""
    return array_remove(split(text, f"[{WORD_DELIMITERS}]"), "")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))
