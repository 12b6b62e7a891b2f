"""The enrichment job: join stored listens with songs and users, and write the enriched rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunetally.operators.enrichment import enrich, fill_unknown
from tunetally.operators.joins import lookup_join
from tunetally.operators.versions import as_of_join, moment
from tunetally.schemas import EVENT, LISTENS, SONG_DETAILS, USER_DETAILS
from tunetally.scratch import materialize
from tunetally.sizing import repartition_if_small, stored_bytes
from tunetally.sources import paths
from tunetally.sources.tables import read_input, store

# As plain CSV, enriched rows take over ten times the space that their listens take as Parquet.
GZIP_ABOVE_BYTES = 16 << 20


def run_enrichment(
    spark: SparkSession,
    listens: str,
    songs: str,
    users: str,
    output: str,
    input_format: str = "csv",
    output_format: str = "csv",
    listen_schema: StructType | None = None,
    gzip: bool | None = None,
) -> DataFrame:
    """Overwrite `output` with the enriched listens and return the stored rows. Raises on failure.

    The columns of `listen_schema` pass through. Parquet input defaults to the listen history
    schema; CSV input defaults to the three required columns plus any extra columns as strings.

    `gzip` controls CSV output compression. By default it is enabled when the listens exceed
    `GZIP_ABOVE_BYTES` as Parquet, which is about a million rows.
    """
    paths.require_no_overlap(spark, output, [listens, songs, users])
    input_schema = listen_schema or (EVENT if input_format == "csv" else LISTENS)
    events = read_input(
        spark, listens, input_schema, input_format, extras=listen_schema is None
    )
    enriched = enrich(
        repartition_if_small(events),
        read_input(spark, songs, SONG_DETAILS, input_format),
        read_input(spark, users, USER_DETAILS, input_format),
    )
    gzip = stored_bytes(events) > GZIP_ABOVE_BYTES if gzip is None else gzip
    return store(enriched, output, output_format, gzip)


def enrich_as_of_upload(
    listens: DataFrame, song_versions: DataFrame, user_versions: DataFrame, output: str
) -> DataFrame:
    """Enrich `listens` with the details as of their file's `modified_at`; write and return them.

    The versions are stored tables from `tunetally.operators.versions`. `song_export` and
    `user_export` identify the export that each row's details come from, if any.
    """
    enriched = listens = materialize(listens, "listens")
    histories = {
        "user": ("user_id", user_versions),
        "song": ("track_id", song_versions),
    }
    for dimension, (key, history) in histories.items():
        details = as_of_join(listens, history, key, "modified_at")
        details = details.withColumnRenamed("export", f"{dimension}_export")
        join_key = {"moment": moment(key, "modified_at")}
        profile = listens.withColumns(join_key)
        enriched = lookup_join(
            enriched.withColumns(join_key), details, "moment", profile=profile
        )
    detail_cols = [*SONG_DETAILS.names[1:], "user_name", "song_export", "user_export"]
    return store(fill_unknown(enriched.select(*listens.columns, *detail_cols)), output)
