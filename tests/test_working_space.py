"""Tests for the disk usage of materialized intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

from promolens.sources.scratch import materialize


def test_materialize_compresses_random_hex_ids(spark):
    materialized_df = materialize(
        spark.range(20_000).selectExpr("md5(string(id)) AS person")
    )
    n_bytes = sum(
        Path(urlparse(uri).path).stat().st_size for uri in materialized_df.inputFiles()
    )
    assert n_bytes < 20_000 * 22
