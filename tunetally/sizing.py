"""Size estimation and partitioning helpers. These affect query plans but never results."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tunetally.scratch import materialize

# Logical plan nodes that scan a stored table, whose size is measured rather than estimated.
_SCAN_NODE_TYPES = ("LogicalRelation", "HiveTableRelation", "DataSourceV2ScanRelation")
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Approximate ratio of shuffle size to on-disk size.
_SHUFFLE_EXPANSION_FACTOR = 4
_LEAST_TASK_BYTES = 1 << 20


def estimate_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: file size for a scan, but a large overestimate after a join."""
    return _get_plan_bytes(_get_optimized_plan(df))


def get_known_row_count(df: DataFrame) -> int | None:
    """Return the row count if known without running a job, e.g. for a materialized cache."""
    row_count = _get_optimized_plan(df).stats().rowCount()
    return int(str(row_count.get())) if row_count.isDefined() else None


def stored_bytes(df: DataFrame) -> int:
    """Return the total size of the stored tables `df` scans, ignoring those of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = [
        _get_plan_bytes(node)
        for node in _get_leaf_nodes(df)
        if node.nodeName() in _SCAN_NODE_TYPES
    ]
    return sum(size for size in sizes if size < default_size)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimate_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def has_broadcastable_inputs(df: DataFrame) -> bool:
    """Return whether every input of `df` is within the broadcast threshold."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    return all(_get_plan_bytes(node) <= threshold for node in _get_leaf_nodes(df))


def materialize_for_size_stats(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate, unless broadcastable, so joins are planned with its actual size."""
    return summary if is_broadcastable(summary) else materialize(summary, "summary")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` only if small, since small tables are often one row group and one task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if is_broadcastable(df) else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose input rows are small but expensive to process.

    Adaptive query execution sizes stages by input bytes and would coalesce it into a single task.
    A few tasks per core are enough unless dynamic allocation is enabled.
    """
    cores = spark.sparkContext.defaultParallelism
    num_tasks = max(cores, get_shuffle_partitions(spark))
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return num_tasks if dynamic_allocation else min(num_tasks, 3 * cores)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from the on-disk input size of `df` and a target size per task."""
    spark = df.sparkSession
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    advisory_size = java_utils.byteStringAsBytes(
        spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY)
    )
    return 1 + stored_bytes(df) // max(
        advisory_size // _SHUFFLE_EXPANSION_FACTOR, _LEAST_TASK_BYTES
    )


def repartition_by_keys(
    df: DataFrame, *keys: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count to the input size of `df` or `like`.

    Aggregations and windows that include these keys then need no further shuffle. This helps when
    groups are so small that map-side aggregation uses memory without reducing the shuffle.
    """
    num_partitions = estimate_task_count(df if like is None else like)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


def _get_leaf_nodes(df: DataFrame) -> list[JavaObject]:
    leaves = _get_optimized_plan(df).collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _get_plan_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
