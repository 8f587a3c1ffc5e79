"""Spark SQL expression helpers used across the library.

Expressions are built as SQL strings: one call sends a whole expression to the JVM, whereas
``Column`` operators make several Py4J round trips per node.
"""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def indicator(condition: str) -> str:
    """Return SQL that evaluates to 1 if the condition is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 for a zero denominator or a null operand."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null, so that aggregates skip it."""
    return f"nanvl({expr}, NULL)"


def period_index(hour: str, hours_per_period: int) -> str:
    """Return SQL for an hour's day or week index, rounding down even for negative hours."""
    return f"({hour} DIV {hours_per_period} - {indicator(f'{hour} % {hours_per_period} < 0')})"


def parse_yyyymmdd(expr: str) -> str:
    """Return SQL that parses an eight-digit ``yyyyMMdd`` number as a date, or null if invalid."""
    digits = f"CAST({expr} AS STRING)"
    iso_date = (
        f"concat_ws('-', left({digits}, 4), substr({digits}, 5, 2), right({digits}, 2))"
    )
    return (
        f"if({expr} BETWEEN 10000000 AND 99999999, try_cast({iso_date} AS DATE), NULL)"
    )


def uniform_draw(key_columns: Sequence[str], seed: int) -> str:
    """Return SQL that hashes the key columns and the seed to a uniform value in [0, 1).

    Unlike ``rand``, it is deterministic across task retries and repartitioning.
    """
    return f"(shiftrightunsigned(xxhash64({seed}, {', '.join(key_columns)}), 11) / {2**53}D)"


def double_literal(value: float) -> str:
    """Return a full-precision SQL literal for a finite double."""
    return f"{float(value)!r}D"


def string_literal(text: str) -> str:
    """Return a SQL string literal, hex-encoded so that quotes and backslashes need no escaping."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def json_literal(value: Any, data_type: str) -> str:
    """Return SQL for a nested value that is constant-folded to one literal regardless of size."""
    return f"from_json({string_literal(json.dumps(value))}, '{data_type}')"
