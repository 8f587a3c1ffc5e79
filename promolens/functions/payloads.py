"""Event payload parsing, shared by the typed event log and raw JSON ingestion."""


def coalesce_offer_id(underscore_field: str, space_field: str) -> str:
    """Return SQL that coalesces both spellings of the offer id key; empty strings count as null."""
    return f"coalesce(nullif({underscore_field}, ''), nullif({space_field}, ''))"


def parse_plain_decimal(expr: str) -> str:
    """Return SQL that parses a plain decimal string; ``NaN``, ``1e3`` or padding yield null."""
    return rf"if({expr} RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z', try_cast({expr} AS DOUBLE), NULL)"
