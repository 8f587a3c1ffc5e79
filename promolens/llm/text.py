"""Column expressions shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def document_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid collisions with temporary columns."""
    return struct("*").alias("document")


def content_hash(content: Column) -> Column:
    """Return the content's SHA-256 truncated to 128 bits, for use as a join or grouping key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
