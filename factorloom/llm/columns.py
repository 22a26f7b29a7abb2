"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    replace,
    sha2,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(F.col(column).cast("string")), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text at each whitespace character. Consecutive whitespace yields empty strings.

    Splitting on a single character avoids a regular expression and takes half the time.
    """
    for char in "\t\n\v\f\r":
        text = replace(text, lit(char), lit(" "))
    return split(text, " ")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def row_hash() -> Column:
    """Hash the id and text to distinguish documents with a duplicate or null ``doc_id``."""
    return xxhash64(F.col("doc_id").cast("long"), sanitize_text())


def text_digest() -> Column:
    """Return the binary SHA-256 digest of the sanitized text, for exact matching."""
    return unhex(sha2(sanitize_text(), 256))


def wrap_in_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with ``extra_columns``.

    Select ``row.*`` to restore the original columns.
    """
    return df.select(
        struct("*").alias("row"),
        *(col.alias(name) for name, col in extra_columns.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]
