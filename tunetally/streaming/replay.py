"""Replay of a stored table through a streaming job, for bootstrapping or testing."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.times import epoch_seconds
from tunetally.scratch import new_scratch_path
from tunetally.streaming.job import StreamJob

NUM_DELIVERIES = 3


def deliveries(
    df: DataFrame, time_col: str, count: int = NUM_DELIVERIES
) -> Iterator[DataFrame]:
    """Split `df` into up to `count` similarly sized chunks, ordered by the non-null `time_col`."""
    seconds = epoch_seconds(time_col)
    quantiles = F.lit([i / count for i in range(count)])
    boundaries = sorted(
        set(df.agg(F.percentile_approx(seconds, quantiles, 100)).first()[0] or [])
    )[1:]
    for boundary in boundaries:
        yield df.filter(seconds < boundary)
        df = df.filter(seconds >= boundary)
    yield df


def replay(
    df: DataFrame,
    time_col: str,
    job_factory: Callable[[str], StreamJob],
    count: int = NUM_DELIVERIES,
) -> StreamJob:
    """Stream `df` through the job created by `job_factory(folder)`, and return the job.

    The job stops after each chunk, and a new instance resumes using only the state in the folder.
    """
    spark = df.sparkSession
    source_path = new_scratch_path(spark, "feed")
    folder = new_scratch_path(spark, "stream")
    for chunk in deliveries(df, time_col, count):
        chunk.write.parquet(source_path, mode="append")
        job_factory(folder).catch_up(
            spark.readStream.schema(df.schema).parquet(source_path)
        )
    return job_factory(folder)
