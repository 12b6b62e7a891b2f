"""Session defaults for applications that run these jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# By default Spark launches one task per path, up to 10,000, just to list a batch of files.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_CONCURRENT_JOBS = 8

# These do not affect results. Master, sizing and `spark.checkpoint.dir` come from the cluster.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    LISTING_PARALLELISM_KEY: "64",
    # Every sort and aggregation in a task zeroes a full memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in a cloned session; isolated clones recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder(app_name: str = "tunetally") -> SparkSession.Builder:
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Temporarily override a session config value, restoring the original on exit."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def side_by_side[Item, Outcome](
    spark: SparkSession, job: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Run independent Spark jobs concurrently to improve executor core utilization."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
