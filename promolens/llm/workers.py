"""Cache state that is expensive to build, for reuse across tasks in the same Python worker."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

State = TypeVar("State")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], State]
) -> Callable[[], State]:
    """Return a getter for tasks that lazily calls ``factory`` once per worker and caches the result.

    The state is stored in a broadcast variable because a worker reuses its copy across tasks.
    Results must not depend on cached state: a new worker starts with an empty cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> State:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
