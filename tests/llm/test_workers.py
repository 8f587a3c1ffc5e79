import os
import uuid

import pyarrow as pa

from promolens.llm.workers import cache_per_worker


def test_tasks_on_same_worker_share_cached_state(spark):
    get_name = cache_per_worker(spark, lambda: uuid.uuid4().hex)

    def report_worker_state(batches):
        for _ in batches:
            yield pa.record_batch({"worker": [os.getpid()], "name": [get_name()]})

    df = spark.range(64, numPartitions=64)
    rows = df.mapInArrow(report_worker_state, "worker long, name string").collect()
    assert (
        len({row.name for row in rows}) == len({row.worker for row in rows}) < len(rows)
    )
