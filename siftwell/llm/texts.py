"""Input column selection and word tokenization shared by the text operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import column, require_columns

_ASCII_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return F.coalesce(column(name), F.lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other input columns cannot collide with an operator's columns."""
    require_columns(docs, [id_column, text_column])
    return docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("bigint")


def tokenize_words(text: Column) -> Column:
    """Split text into tokens of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Replacing separators with spaces and splitting on them is about 20 times as fast as matching that character class.
    """
    spaces = " " * len(_ASCII_SEPARATORS)
    normalized = F.translate(
        text,
        string.ascii_uppercase + _ASCII_SEPARATORS,
        string.ascii_lowercase + spaces,
    )
    return F.array_remove(F.split(normalized, " "), "")
