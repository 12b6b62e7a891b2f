"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.sizing import (
    estimate_task_count,
    estimate_bytes,
    is_broadcastable,
    get_known_row_count,
    get_shuffle_partitions,
    get_task_count,
)

# A key is hot if it has at least 1 / HOT_KEY_RATIO of the rows, so at most this many keys are hot.
HOT_KEY_RATIO = 1000
# Hot keys are estimated from a sample of about this size. They affect the plan, never the result.
_PROFILE_BYTES = 64 << 20
_PROFILE_ROWS = 100 * HOT_KEY_RATIO
_MAX_BROADCAST_HASHES = 4_000_000


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    profile: DataFrame | None = None,
    clean: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Join `facts` to `dimension` on `key`, handling large dimensions and key skew.

    If either side is within the session's broadcast threshold, this is a plain join, in which
    Spark broadcasts a small dimension. Otherwise hot keys are salted, and the partition count is
    raised if the facts are too large for the session's shuffle partitions.

    Hot keys are sampled from `profile`, which defaults to `facts`. Pass a table of similar size and
    keys if it is cheaper to scan. A stream can't be sampled and needs a `profile` to be salted.

    `clean(dimension, *per)` deduplicates the dimension within each group of the `per` columns.
    A large dimension is then shuffled once, for both the deduplication and the join.
    """
    profile = facts if profile is None else profile
    cleaned = clean(dimension) if clean else dimension
    if (
        profile.isStreaming
        or is_broadcastable(cleaned)
        or (not facts.isStreaming and is_broadcastable(profile))
    ):
        return facts.join(cleaned, key, how)
    required_tasks = 0 if facts.isStreaming else estimate_task_count(profile)
    num_partitions = (
        required_tasks
        if required_tasks > get_shuffle_partitions(facts.sparkSession)
        else None
    )
    return salted_join(
        facts,
        dimension,
        key,
        find_hot_keys(profile, key),
        how,
        num_partitions,
        clean=clean,
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, profile: DataFrame | None = None
) -> DataFrame:
    """Inner join like `lookup_join`, for outputs that are far larger than the inputs.

    Even small inputs are salted and repartitioned, so that no single task expands a hot key.
    """
    hot_keys = find_hot_keys(left if profile is None else profile, key)
    num_partitions = max(get_task_count(left.sparkSession), estimate_task_count(left))
    return salted_join(
        left, right, key, hot_keys, "inner", num_partitions, F.hash(*left.columns)
    )


def prepare_lookup_join(facts: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Profile `facts` once and return a reusable inner `lookup_join` for iterative algorithms."""
    if is_broadcastable(facts):
        return lambda dimension: facts.join(dimension, key)
    hot_keys = find_hot_keys(facts, key)
    return lambda dimension: salted_join(facts, dimension, key, hot_keys, "inner")


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: Sequence,
    how: str = "left",
    num_partitions: int | None = None,
    salt_source: Column | None = None,
    clean: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting `hot_keys` and null keys across partitions.

    Only the dimension rows of hot keys are replicated. A fact's salt comes from `salt_source`. The
    default is its partition id, which is stable across task retries and can split identical rows.
    """
    num_salts = get_shuffle_partitions(facts.sparkSession)
    is_hot = F.col(key).isin(list(hot_keys))
    salt_source = F.spark_partition_id() if salt_source is None else salt_source
    fact_salt = F.when(
        is_hot | F.col(key).isNull(), F.pmod(salt_source, F.lit(num_salts))
    ).otherwise(0)
    dimension_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_facts = facts.withColumn("_salt", fact_salt)
    repartition_args = (
        [num_partitions, key, "_salt"] if num_partitions else [key, "_salt"]
    )
    if num_partitions:
        salted_facts = salted_facts.repartition(*repartition_args)
    if clean:
        # Also deduplicate hot keys before salting, so that their duplicates aren't replicated.
        hot_rows = clean(dimension.filter(is_hot)).withColumn("_salt", dimension_salts)
        other_rows = (
            dimension.filter(~is_hot)
            .withColumn("_salt", dimension_salts)
            .select(*hot_rows.columns)
        )
        salted_dimension = clean(
            hot_rows.union(other_rows).repartition(*repartition_args), "_salt"
        )
    else:
        salted_dimension = dimension.withColumn("_salt", dimension_salts)
    return salted_facts.join(salted_dimension, [key, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null values of `key` estimated to hold at least 1 / HOT_KEY_RATIO of the rows.

    The result is cached, so a table that is joined several times is sampled only once.
    """
    keys = df.select(key)
    size_bytes = estimate_bytes(df)
    cache_entry = _get_hot_key_cache(keys.semanticHash(), *keys.dtypes, size_bytes)
    if not cache_entry:
        cache_entry.append(_sample_hot_keys(keys, size_bytes, get_known_row_count(df)))
    return cache_entry[0]


@lru_cache(maxsize=64)
def _get_hot_key_cache(*identity) -> list[list]:
    """Return a column's hot-key cache entry. Caching its DataFrame would retain shuffle files."""
    return []


def _sample_hot_keys(keys: DataFrame, table_bytes: int, table_rows: int | None) -> list:
    target_fraction = (
        _PROFILE_ROWS / table_rows
        if table_rows
        else _PROFILE_BYTES / max(table_bytes, 1)
    )
    fraction = min(1.0, max(1e-4, target_fraction))
    counts = (
        keys.sample(fraction, seed=0)
        .rollup(*keys.columns)
        .agg(F.count("*").alias("rows"))
    )
    # Allow two extra rows: the rollup's grand total, which sorts first, and a possible null key.
    top = counts.orderBy(F.desc("rows")).limit(HOT_KEY_RATIO + 2).collect()
    return [
        value
        for value, n in top
        if value is not None and n * HOT_KEY_RATIO >= top[0]["rows"]
    ]


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], batch_rows: int
) -> DataFrame:
    """Filter `table` to roughly the `keys` in `batch`, before any shuffle.

    The batch's key hashes are broadcast. If `batch_rows` is too large, `table` is returned as is.
    """
    if batch_rows > _MAX_BROADCAST_HASHES:
        return table
    hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_batch_key")))
    return table.join(hashes, F.xxhash64(*keys) == F.col("_batch_key"), "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. The result has each key column once."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())
