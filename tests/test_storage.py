import random
from types import SimpleNamespace

import pytest

from promolens.sources.files import Folder
from promolens.sources.journal import Journal, SnapshotSpec
from promolens.sources.scratch import (
    LOCAL_FOLDER_ENV_VAR,
    materialize,
    new_scratch_path,
    get_shared_folder,
)
from promolens.sources.tables import CsvTable, SavedTable
from tests.campaigns import make_dataframe
from tests.comparisons import assert_same_rows


def test_csv_round_trip_preserves_strings_numbers_and_nulls(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "﻿",
        "\0",
    ]
    texts = [None, "", "null", "NaN", '""', "x" * 20_000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2000)]
    numbers = [None, 0.0, 0.1 + 0.2, 1e-300, -1e300, float("inf")]
    rows = [
        (text, i, rng.choice(numbers), rng.choice(texts))
        for i, text in enumerate(texts)
    ]
    schema = "first STRING, number BIGINT, amount DOUBLE, last STRING"
    result_df = CsvTable(spark, str(tmp_path), schema).write(
        make_dataframe(spark, rows, schema)
    )
    assert sorted(map(tuple, result_df.collect()), key=lambda row: row[1]) == rows


def test_csv_files_have_a_header_and_no_index(spark, tmp_path):
    schema = "id STRING, n INT"
    CsvTable(spark, str(tmp_path), schema).write(
        make_dataframe(spark, [("a", 1)], schema).coalesce(1)
    )
    assert [file.read_text() for file in tmp_path.glob("*/*.csv")] == ["id,n\na,1\n"]


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path), "id BIGINT")

    def simulate_interrupted_write():
        with pytest.raises(InterruptedError), table.versions.publish() as version:
            spark.range(99).write.parquet(version.folder.path)
            raise InterruptedError

    simulate_interrupted_write()
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    assert table.ensure(lambda: spark.range(2)).count() == 2
    simulate_interrupted_write()
    assert (
        table.ensure(lambda: pytest.fail("a finished table was rebuilt")).count() == 2
    )
    table.write(spark.range(3))
    assert table.read().count() == 3


def test_journal_commits_all_tables_in_a_batch_atomically(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), {"left": "id BIGINT", "right": "id BIGINT"})
    with pytest.raises(InterruptedError), journal.append("monday") as entry:
        entry.write("left", spark.range(5))
        raise InterruptedError
    assert journal.deliveries() == []
    assert journal.read("left").isEmpty()

    for batch_name in ("monday", "day--3"):
        with journal.append(batch_name) as entry:
            entry.write("left", spark.range(5))
            entry.write("right", spark.range(1))
    assert journal.deliveries() == ["monday", "day--3"]
    assert (journal.read("left").count(), journal.read("right").count()) == (10, 2)


def test_batch_name_must_be_a_valid_folder_name(spark, tmp_path):
    with pytest.raises(ValueError, match="label"), Journal(
        spark, str(tmp_path), {}
    ).append("a/b"):
        pass


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_shared_folder(session) == "hdfs:///work"


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert new_scratch_path(spark, "x").startswith(get_shared_folder(spark))
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    materialized_df = materialize(spark.range(4).selectExpr("rand() AS draw"))
    assert materialized_df.collect() == materialized_df.collect()


def test_env_var_overrides_shared_folder_in_local_mode(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/house"}
    )
    monkeypatch.delenv(LOCAL_FOLDER_ENV_VAR, raising=False)
    assert get_shared_folder(session) == "file:/house"
    monkeypatch.setenv(LOCAL_FOLDER_ENV_VAR, "/elsewhere")
    assert get_shared_folder(session) == "/elsewhere"


def test_journal_io_per_batch_is_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("promolens.sources.journal.DELIVERIES_PER_ERA", 4)
    calls, locate = [], Folder._locate
    monkeypatch.setattr(
        Folder, "_locate", lambda *args: calls.append(args) or locate(*args)
    )
    schemas = dict.fromkeys(["seen", "out"], "id BIGINT")
    snapshots = {"seen": SnapshotSpec("id % 8", ["id"])}
    journal = Journal(spark, str(tmp_path), schemas, snapshots)
    io_counts = []
    for batch_id in range(16):
        calls.clear()
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        assert not journal.has(f"d{batch_id}")
        files = journal.read("seen", near=spark.range(1)).inputFiles()
        with journal.append(f"d{batch_id}", {"last": batch_id}) as entry:
            entry.write("seen", batch_df)
            entry.write("out", batch_df)
        io_counts.append((len(calls), len(files)))
    assert io_counts[4:8] == io_counts[8:12] == io_counts[12:]

    reopened = Journal(spark, str(tmp_path), schemas, snapshots)
    assert reopened.deliveries() == [f"d{batch_id}" for batch_id in range(16)]
    assert reopened.notes() == {"last": 15}
    for table in schemas:
        assert_same_rows(reopened.read(table), spark.range(16))
    assert_same_rows(reopened.read("seen", near=spark.range(3, 4)), [(3,), (11,)])


def test_interrupted_snapshot_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("promolens.sources.journal.DELIVERIES_PER_ERA", 1)

    def open_journal():
        return Journal(
            spark,
            str(tmp_path),
            {"seen": "id BIGINT"},
            {"seen": SnapshotSpec("0", ["id"])},
        )

    def append_batch(batch_id):
        with open_journal().append(f"d{batch_id}") as entry:
            entry.write("seen", spark.range(batch_id, batch_id + 1))

    def raise_interrupted(*_):
        raise InterruptedError

    append_batch(0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_json", raise_interrupted)
        append_batch(1)
    assert open_journal().has("d1")
    assert_same_rows(open_journal().read("seen"), spark.range(2))
    append_batch(2)
    assert_same_rows(open_journal().read("seen"), spark.range(3))
