"""Read a service's tables from a dataset folder with one `<name>.parquet` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunetally import schemas
from tunetally.operators.catalog import EXPORT_ORDER
from tunetally.operators.enrichment import enrich, prune_users_for_counting
from tunetally.operators.kpis import sum_plays, track_plays
from tunetally.scratch import materialize
from tunetally.sizing import repartition_if_small
from tunetally.sources.csv_files import parse_records, split_snapshot_blocks


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def listens(self) -> DataFrame:
        """Return the listen history, with one row per delivered play record."""
        return self._table("listens", schemas.LISTENS)

    def songs(self) -> DataFrame:
        """Return one row per catalogue entry; a track can have several."""
        return self._table("songs", schemas.SONGS)

    def users(self) -> DataFrame:
        """Return one row per account record; a user can have several."""
        return self._table("users", schemas.USERS)

    def landing_files(self) -> DataFrame:
        """Return a snapshot of the landing area: one row per object, with its text content."""
        return self._table("landing_files", schemas.LANDING_FILES)

    def queue_messages(self) -> DataFrame:
        """Return one row per delivery of an upload notification."""
        return self._table("queue_messages", schemas.QUEUE_MESSAGES)

    def repaired_messages(self) -> DataFrame:
        """Return redelivery attempts for invalid notifications, in the `queue_messages` format."""
        attempts = self._table("repaired_messages", schemas.REPAIRED_MESSAGES)
        return attempts.withColumnRenamed("repaired_at", "sent_at")

    def reuploaded_files(self) -> DataFrame:
        """Return a snapshot of the objects re-uploaded under an existing `landing_files` key."""
        return self._table("reuploaded_files", schemas.LANDING_FILES)

    def withdrawal_requests(self) -> DataFrame:
        """Return one row per request to remove a faulty file from the listen history."""
        return self._table("withdrawal_requests", schemas.WITHDRAWAL_REQUESTS)

    def catalog_files(self, kind: str) -> DataFrame:
        """Return a snapshot of the newer export files of the given `kind`: `songs` or `users`."""
        files = self._table("catalog_files", schemas.CATALOG_FILES)
        return files.filter(files.kind == kind).drop("kind")

    def enriched(self, spread: bool = False) -> DataFrame:
        """Return all enriched listens for reporting, without the `user_name` column.

        If `spread` is set, a small history is first repartitioned across all cores.
        """
        listens = repartition_if_small(self.listens()) if spread else self.listens()
        users = prune_users_for_counting(self.users())
        return enrich(listens, self.songs(), users).drop("user_name")

    def track_plays(self) -> DataFrame:
        """Return play counts of the enriched history per day and track."""
        return track_plays(self.listens(), self.songs(), self.users())

    def song_plays(self) -> DataFrame:
        """Return play counts of the enriched history per day, genre and title."""
        return sum_plays(self.track_plays(), "track_name")

    def exported(self, kind: str) -> DataFrame:
        """Parse and materialize the export records of one `kind`, with their file key and time."""
        schema = {"songs": schemas.SONG_DETAILS, "users": schemas.USER_DETAILS}[kind]
        blocks = split_snapshot_blocks(self.catalog_files(kind))
        return materialize(parse_records(blocks, schema, EXPORT_ORDER), "exported")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
