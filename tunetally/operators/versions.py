"""Version history and point-in-time lookups for song and user details."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetally.operators.catalog import EXPORT_ORDER
from tunetally.operators.joins import lookup_join
from tunetally.scratch import materialize


def build_version_history(
    original: DataFrame, exported: DataFrame, key: str
) -> DataFrame:
    """Build an SCD Type 2 history of each id's rows, with their `export` and validity period.

    An export replaces all rows of an id, from `valid_from` (inclusive) to `valid_to` (exclusive).
    Among exports with the same timestamp, the greatest `object_key` wins. The cleaned `original`
    rows have a null `export` and `valid_from`, and the latest version has a null `valid_to`.
    """
    export_rows = (
        exported.select(*original.columns, *EXPORT_ORDER).dropna(subset=key).distinct()
    )
    version_window = Window.partitionBy(key).orderBy("modified_at")
    periods = (
        export_rows.groupBy(key, "modified_at")
        .agg(F.max("object_key").alias("object_key"))
        .withColumn("valid_to", F.lead("modified_at").over(version_window))
    )
    updates = export_rows.join(periods, [key, *EXPORT_ORDER])
    first_exports = export_rows.groupBy(key).agg(F.min("modified_at").alias("valid_to"))
    baseline = lookup_join(original.dropna(subset=key), first_exports, key)
    renames = {"modified_at": "valid_from", "object_key": "export"}
    return baseline.unionByName(
        updates.withColumnsRenamed(renames), allowMissingColumns=True
    )


def as_of_join(df: DataFrame, history: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the details and `export` in effect for each `moment` (id and timestamp) in `df`.

    A range join would compare every play of a popular track with each of its versions. Instead,
    the distinct (id, timestamp) pairs are unioned with the version start times and `valid_from` is
    forward-filled, so only equi-joins are needed.
    """
    lookups = (
        df.select(key, time_col).dropna().distinct().withColumn("asked", F.lit(True))
    )
    starts = (
        history.select(key, "valid_from")
        .distinct()
        .withColumn(time_col, F.col("valid_from"))
    )
    running_window = Window.partitionBy(key).orderBy(time_col)
    matches = (
        lookups.unionByName(starts, allowMissingColumns=True)
        .withColumn("valid_from", F.max("valid_from").over(running_window))
        .filter("asked")
        .select(
            moment(key, time_col).alias("moment"),
            moment(key, "valid_from").alias("version"),
        )
    )
    details = history.withColumn("version", moment(key, "valid_from"))
    effective = lookup_join(
        materialize(matches, "moments"), details, "version", "inner"
    )
    return materialize(
        effective.drop("version", key, "valid_from", "valid_to"), "details"
    )


def moment(key: str, time_col: str) -> Column:
    """Combine an id and a timestamp into one string join key, so that hot keys can be salted."""
    return F.concat(
        F.coalesce(F.col(time_col).cast("string"), F.lit("")), F.lit("|"), key
    )
