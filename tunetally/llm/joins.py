"""Join results back to a corpus, broadcasting them when small enough to avoid shuffling text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.llm.columns import document_key
from tunetally.operators.joins import find_hot_keys, salted_join
from tunetally.sizing import estimate_bytes

BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD = 48


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized table, broadcasting it if it fits and salting hot keys otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df.hint("merge"), key, find_hot_keys(df, key), how)


def join_on_document_key(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table whose `document` column holds their `document_key`."""
    right_df = (
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df.hint("merge")
    )
    joined = docs.join(right_df, document_key() == right_df["document"], how)
    return joined if how in ("semi", "anti") else joined.drop(right_df["document"])


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and `df` fits in `BROADCAST_BYTES` uncompressed."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if threshold.startswith("-") or estimate_bytes(df) > BROADCAST_BYTES:
        return False
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES
