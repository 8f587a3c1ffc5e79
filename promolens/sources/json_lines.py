"""Strict schema validation of raw JSON Lines input, with one status per line.

Spark's JSON reader is lenient: it coerces numbers to strings for string fields, and ignores
trailing content after the first value. Lines are therefore parsed as variants, which preserve
each field's JSON type, and validated against the declared fields.

The variant parser rejects very long numbers, keys and strings, as well as deep nesting. The few
long lines it rejects fall back to Python's parser and are pruned to the declared fields before
validation. Only nesting beyond Python's own limit (thousands of levels) still counts as malformed.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, udf

from promolens.functions.expressions import aliased_columns
from promolens.functions.payloads import parse_plain_decimal, coalesce_offer_id
from promolens.functions.skew import join_group_summary

# Variant types accepted for each declared type.
_VARIANT_TYPES = {
    "STRING": ("STRING",),
    "BIGINT": ("BIGINT",),
    "DOUBLE": ("BIGINT", "DECIMAL", "DOUBLE"),
    "OBJECT": ("OBJECT",),
}
_PAYLOAD_KEYS = ("offer_id", "offer id", "amount")

# Lines shorter than this many bytes cannot exceed any of the variant parser's limits.
_LONG_LINE_THRESHOLD = 1000


@dataclass(frozen=True)
class Field:
    """A top-level JSON field. Optional fields may be missing or null, but not of the wrong type.

    ``members`` lists the keys to read from an object field.
    """

    name: str
    type: str
    optional: bool = False
    members: Sequence[str] = ()


EVENT_FIELDS = (
    Field("person", "STRING"),
    Field("event", "STRING"),
    Field("time", "BIGINT"),
    Field("value", "OBJECT", members=_PAYLOAD_KEYS),
)
PROFILE_FIELDS = (
    Field("id", "STRING"),
    Field("age", "BIGINT"),
    Field("gender", "STRING", optional=True),
    Field("income", "DOUBLE", optional=True),
    Field("became_member_on", "BIGINT", optional=True),
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files and assign each line a sequential ``line_id``, in file name order.

    Each file split is numbered by its own task, then offset by the line counts of earlier splits.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(path).selectExpr(
        "value AS line",
        "monotonically_increasing_id() AS position",
        *[f"_metadata.{name}" for name in split_keys],
    )
    preceding_count = f"sum(size) OVER (ORDER BY {', '.join(split_keys)}) - size"
    offsets = (
        lines.groupBy(*split_keys)
        .agg(*aliased_columns(size="count(*)", start="min(position)"))
        .selectExpr(*split_keys, f"{preceding_count} - start AS shift")
    )
    return join_group_summary(lines, offsets, split_keys).selectExpr(
        "position + shift AS line_id", "line"
    )


def _has_type(variant: str, declared_type: str) -> str:
    pattern = "|".join(_VARIANT_TYPES[declared_type])
    return f"schema_of_variant({variant}) RLIKE '^(?:{pattern})'"


def _cast_variant(variant: str, declared_type: str) -> str:
    return f"if({_has_type(variant, declared_type)}, try_cast({variant} AS {declared_type}), NULL)"


def _is_valid_field(field: Field) -> str:
    value = f"record.{field.name}"
    null_clause = (
        f" OR {value} IS NULL OR is_variant_null({value})" if field.optional else ""
    )
    return f"({_has_type(value, field.type)}{null_clause})"


def _project_declared_fields(line_col: str, fields: Sequence[Field]) -> Column:
    """Prune a JSON line to the declared fields; return null if it is not standard JSON."""
    declared_keys = {field.name: dict.fromkeys(field.members, {}) for field in fields}

    # Nested functions are serialised with the UDF, so executors do not need this package.
    def prune(value: object, keys: dict) -> str:
        if isinstance(value, dict):
            pairs = [
                f'"{key}":{prune(value[key], keys[key])}'
                for key in keys
                if key in value
            ]
            return "{" + ",".join(pairs) + "}"
        if isinstance(value, float):
            return repr(value).replace("inf", "1e999")
        return "[]" if isinstance(value, list) else json.dumps(value)

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not standard JSON.")

    def parse_integer(digits: str) -> int | float:
        return int(digits) if len(digits) < 100 else float(digits)

    def project_line(text: str) -> str | None:
        try:
            return prune(
                json.loads(
                    text, parse_int=parse_integer, parse_constant=reject_constant
                ),
                declared_keys,
            )
        except (ValueError, RecursionError):
            return None

    return udf(project_line, "string", useArrow=True)(line_col)


def _parse_lines(
    lines: DataFrame, fields: Sequence[Field], output_exprs: Mapping[str, str]
) -> DataFrame:
    """Parse lines into ``line_id``, ``line``, ``status`` and the ``output_exprs`` columns.

    The expressions are evaluated against ``record``, and are null unless the status is 'ok'.
    """
    is_unparseable = "try_parse_json(concat('[', line, ']')) IS NULL"
    needs_fallback = (
        f"if(octet_length(line) > {_LONG_LINE_THRESHOLD}, {is_unparseable}, false)"
    )
    native_df = lines.filter(f"NOT {needs_fallback}").withColumn("text", col("line"))
    fallback_df = lines.filter(needs_fallback).withColumn(
        "text", _project_declared_fields("line", fields)
    )
    return _validate_lines(native_df.union(fallback_df), fields, output_exprs)


def _validate_lines(
    lines: DataFrame, fields: Sequence[Field], output_exprs: Mapping[str, str]
) -> DataFrame:
    # Parse the text inside an array, followed by its own hash as a sentinel. The sentinel is the
    # second element only if the text is exactly one JSON value.
    framed_expr = "try_parse_json(concat('[', text, ',', xxhash64(text), ']'))"
    is_single_object = r"text RLIKE r'\A\s*\{' AND try_variant_get(framed, '$[1]', 'BIGINT') = xxhash64(text)"
    record_type = f"STRUCT<{', '.join(f'{field.name}: VARIANT' for field in fields)}>"
    status_expr = f"""
        CASE WHEN NOT coalesce({is_single_object}, false) THEN 'malformed'
             WHEN {" AND ".join(map(_is_valid_field, fields))} THEN 'ok'
             ELSE 'invalid'
        END
    """
    return (
        lines.selectExpr("line_id", "line", "text", f"{framed_expr} AS framed")
        .selectExpr("*", f"try_variant_get(framed, '$[0]', '{record_type}') AS record")
        .selectExpr("line_id", "line", "record", f"{status_expr} AS status")
        .selectExpr(
            "line_id",
            "line",
            "status",
            *[
                f"if(status = 'ok', {sql}, NULL) AS {name}"
                for name, sql in output_exprs.items()
            ],
        )
    )


def _scalar_field_exprs(fields: Sequence[Field]) -> dict[str, str]:
    return {
        field.name: f"try_cast(record.{field.name} AS {field.type})"
        for field in fields
        if field.type != "OBJECT"
    }


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Mark event lines 'ok', 'invalid' or 'malformed', and flatten the payload of valid ones.

    An offer id is read only from a JSON string, an amount from a number or a plain decimal string.
    """
    offer_id_underscored, offer_id_spaced, amount = (
        f"""try_variant_get(record.value, '$["{key}"]')""" for key in _PAYLOAD_KEYS
    )
    numeric_amount = _cast_variant(amount, "DOUBLE")
    string_amount = _cast_variant(amount, "STRING")
    output_exprs = {
        **_scalar_field_exprs(EVENT_FIELDS),
        "offer_id": coalesce_offer_id(
            _cast_variant(offer_id_underscored, "STRING"),
            _cast_variant(offer_id_spaced, "STRING"),
        ),
        "amount": f"coalesce({numeric_amount}, {parse_plain_decimal(string_amount)})",
    }
    return _parse_lines(lines, EVENT_FIELDS, output_exprs)


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Mark profile lines 'ok', 'invalid' or 'malformed', and cast valid ones without cleaning."""
    return _parse_lines(lines, PROFILE_FIELDS, _scalar_field_exprs(PROFILE_FIELDS))
