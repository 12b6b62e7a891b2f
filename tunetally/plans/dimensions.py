"""Jobs that maintain the song and user dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunetally.operators.catalog import merge_exports
from tunetally.operators.enrichment import clean_songs, clean_users
from tunetally.schemas import SONG_DETAILS, USER_DETAILS
from tunetally.sources import paths
from tunetally.sources.csv_files import read_csv
from tunetally.sources.tables import empty_table, read_table, store


def load_songs(spark: SparkSession, exports_path: str, table_path: str) -> DataFrame:
    """Overwrite `table_path` with the distinct song details in the CSV files at `exports_path`."""
    paths.require_no_overlap(spark, table_path, [exports_path])
    return store(clean_songs(read_csv(spark, exports_path, SONG_DETAILS)), table_path)


def load_users(spark: SparkSession, exports_path: str, table_path: str) -> DataFrame:
    """Overwrite `table_path` with the distinct user details in the CSV files at `exports_path`."""
    paths.require_no_overlap(spark, table_path, [exports_path])
    return store(clean_users(read_csv(spark, exports_path, USER_DETAILS)), table_path)


class Catalog:
    """A song or user table with the given `columns`, stored as numbered versions under `folder`.

    Readers use the latest complete version, so an interrupted merge is never visible. Earlier
    versions are retained for restating results and for rollback.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: StructType, key: str):
        self._spark = spark
        self._folder = folder
        self._columns = columns
        self._key = key

    def version(self) -> int:
        """Return the current version number, or 0 if no version exists yet."""
        return paths.get_latest_complete_version(self._spark, self._folder, "version=")

    def read(self, version: int | None = None) -> DataFrame:
        version = self.version() if version is None else version
        if version == 0:
            return empty_table(self._spark, self._columns)
        return read_table(self._spark, self._path(version), self._columns, "parquet")

    def replace(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` and write it as the next version."""
        return store(
            df.select(*self._columns.names).distinct(), self._path(self.version() + 1)
        )

    def merge(self, exported: DataFrame) -> DataFrame:
        """Merge `exported` records into a new version and return it with each row's lineage."""
        current_version = self.version()
        merged = merge_exports(self.read(current_version), exported, self._key)
        return store(merged, self._path(current_version + 1))

    def _path(self, version: int) -> str:
        return f"{self._folder}/version={version}"


def song_catalog(spark: SparkSession, folder: str) -> Catalog:
    return Catalog(spark, folder, SONG_DETAILS, "track_id")


def user_catalog(spark: SparkSession, folder: str) -> Catalog:
    return Catalog(spark, folder, USER_DETAILS, "user_id")
