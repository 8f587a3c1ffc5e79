"""Jobs that ingest raw batches and quarantine invalid records."""

from pyspark.sql import DataFrame

from promolens.functions.frames import run_concurrently
from promolens.operators.events import (
    deduplicate_events,
    get_invalid_events,
    get_valid_events,
)
from promolens.operators.profiles import merge_profiles
from promolens.sources.json_lines import parse_event_lines, parse_profile_lines
from promolens.sources.schemas import PROFILES
from promolens.sources.scratch import materialize
from promolens.sources.tables import SavedTable, save_table


def get_quarantined_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and status."""
    return parsed_lines.filter("status != 'ok'").select("line_id", "status", "line")


def _ingest(parsed_lines: DataFrame, output_folder: str, table_name: str) -> DataFrame:
    parsed_lines = materialize(parsed_lines)
    valid_records = parsed_lines.filter("status = 'ok'").drop("status", "line")
    run_concurrently(
        parsed_lines.sparkSession,
        [
            lambda: save_table(valid_records, f"{output_folder}/{table_name}"),
            lambda: save_table(
                get_quarantined_lines(parsed_lines), f"{output_folder}/quarantine"
            ),
        ],
    )
    return parsed_lines.drop("line")


def ingest_event_lines(lines: DataFrame, output_folder: str) -> DataFrame:
    """Save valid lines to ``events`` and the rest to ``quarantine``; return all with status."""
    return _ingest(parse_event_lines(lines), output_folder, "events")


def ingest_profile_lines(lines: DataFrame, output_folder: str) -> DataFrame:
    """Save valid lines to ``profiles`` and the rest to ``quarantine``; return all with status."""
    return _ingest(parse_profile_lines(lines), output_folder, "profiles")


def split_event_log(parsed_log: DataFrame, output_folder: str) -> DataFrame:
    """Save deduplicated ``events`` partitioned by kind, and invalid rows to ``quarantine``."""
    events = deduplicate_events(get_valid_events(parsed_log))
    saved_events, _ = run_concurrently(
        parsed_log.sparkSession,
        [
            lambda: save_table(
                events, f"{output_folder}/events", partition_by=["kind"]
            ),
            lambda: save_table(
                get_invalid_events(parsed_log), f"{output_folder}/quarantine"
            ),
        ],
    )
    return saved_events.select(*events.columns)


def upsert_profiles(
    lines: DataFrame, store_folder: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert raw profile lines into ``profiles``, and return the result with ``change_type``.

    ``initial`` seeds the table if it does not exist yet. The table is replaced atomically, so an
    interrupted run leaves the previous version readable and is safe to retry.
    """
    store = SavedTable(lines.sparkSession, f"{store_folder}/profiles", PROFILES)
    existing_profiles = (
        store.read() if initial is None else store.ensure(lambda: initial)
    )
    parsed_lines = materialize(parse_profile_lines(lines))
    save_table(get_quarantined_lines(parsed_lines), f"{store_folder}/quarantine")
    merged = materialize(
        merge_profiles(existing_profiles, parsed_lines.filter("status = 'ok'"))
    )
    store.write(merged.drop("change_type"))
    return merged
