"""CSV ingestion that polls a landing folder instead of relying on notifications."""

import logging
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.text import path_to_key
from tunetally.operators.enrichment import enrich, referred_to
from tunetally.operators.manifest import ARCHIVED
from tunetally.operators.validation import VERDICT, read_valid_listens, with_verdict
from tunetally.schemas import (
    BOOLEAN,
    LANDED_LISTENS,
    LONG,
    SONG_DETAILS,
    STRING,
    TIMESTAMP,
    USER_DETAILS,
    schema,
)
from tunetally.scratch import cached
from tunetally.sources import csv_files, objects, paths
from tunetally.sources.numbered import FAN_IN, NumberedBatchTable
from tunetally.sources.tables import read_or_empty, read_table, store, store_once
from tunetally.streaming.job import StreamJob

log = logging.getLogger(__name__)

_KEY_SCHEMA = schema(object_key=STRING)
# The columns that uniquely identify an upload. Move requests also carry its archive path.
_UPLOAD_KEY = ["path", "size_bytes", "stored_at"]
_MOVE_REQUESTS_SCHEMA = schema(
    _KEY_SCHEMA, path=STRING, size_bytes=LONG, stored_at=TIMESTAMP, target_path=STRING
)
_FILES_SCHEMA = schema(_MOVE_REQUESTS_SCHEMA, VERDICT)
_ENRICHED_SCHEMA = schema(_KEY_SCHEMA, LANDED_LISTENS, SONG_DETAILS, USER_DETAILS)
_COUNTS_SCHEMA = schema(_KEY_SCHEMA, count=LONG)
_MOVE_RESULTS_SCHEMA = schema(_MOVE_REQUESTS_SCHEMA, error=STRING, left_behind=BOOLEAN)


class LandingIngest(StreamJob):
    """Validates, enriches and stores each upload to `landing` exactly once, then archives it.

    Spark's file source skips old, empty and hidden files, and tracks every path it has seen, so
    the stream is used only as a trigger. On each trigger, the executors list the folder. Files
    whose path, size and timestamp are not yet recorded are ingested oldest first, in batches of at
    most `files_per_batch`.

    Each step of a batch persists its output. A restart skips completed steps, since the source
    files may already be archived. Progress records are compacted every `fan_in` batches, so a
    trigger reads only a few folders regardless of how long the job has run.
    """

    def __init__(
        self,
        songs: DataFrame,
        users: DataFrame,
        folder: str,
        landing: str,
        archive: str,
        files_per_batch: int = 3,
        fan_in: int = FAN_IN,
    ):
        super().__init__(songs.sparkSession, folder)
        paths.require_no_overlap(self.spark, landing, [folder, archive])
        self._songs = songs.select(*SONG_DETAILS.names)
        self._users = users.select(*USER_DETAILS.names)
        self._landing = landing
        self._archive = archive
        self._files_per_batch = files_per_batch
        self._files = NumberedBatchTable(
            self.spark, f"{folder}/files", _FILES_SCHEMA, fan_in
        )
        self._counts = NumberedBatchTable(
            self.spark, f"{folder}/counts", _COUNTS_SCHEMA, fan_in
        )
        self._moves = NumberedBatchTable(
            self.spark, f"{folder}/moves", _MOVE_RESULTS_SCHEMA, fan_in
        )
        self._enriched = f"{folder}/enriched"
        self._later_moves = f"{folder}/later_moves"

    def watch(self) -> DataFrame:
        """Return the rate stream that drives this job, emitting one row per trigger."""
        return self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.take_landed()

    def take_landed(self) -> None:
        """Resume any interrupted batch, retry failed moves, and ingest all pending files."""
        batch_number = self._files.last()
        if batch_number > self._moves.last():
            self._finish(batch_number)
        self._roll_up(batch_number)
        inventory = self._take_stock()
        self._retry_moves(inventory.filter("is_stored AND NOT is_archived"))
        sort_key = F.array(F.col("stored_at").cast(STRING), "path")
        pending_files = new_files = inventory.filter("NOT is_stored").withColumn(
            "order", sort_key
        )
        while last_sort_key := self._last_of_batch(pending_files):
            batch_number += 1
            batch_files = pending_files.filter(F.col("order") <= F.lit(last_sort_key))
            store(
                self._validate(batch_files, batch_number),
                self._files.location(batch_number),
            )
            self._finish(batch_number)
            self._roll_up(batch_number)
            pending_files = new_files.filter(F.col("order") > F.lit(last_sort_key))

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self._enriched, _ENRICHED_SCHEMA).select(
            *_ENRICHED_SCHEMA.names
        )

    def rejected(self) -> DataFrame:
        """Return the files that failed validation, with the rejection reason."""
        return self._files.read().filter("NOT validated").select("object_key", "reason")

    def moves(self) -> DataFrame:
        """Return each upload's archive path, move `error` (if any) and `left_behind` flag."""
        attempts = self._moves.read().union(
            read_or_empty(self.spark, self._later_moves, _MOVE_RESULTS_SCHEMA)
        )
        outcome = F.min(F.struct("error", "left_behind")).alias("outcome")
        return (
            attempts.groupBy(*_MOVE_REQUESTS_SCHEMA.names)
            .agg(outcome)
            .select(*_MOVE_REQUESTS_SCHEMA.names, "outcome.*")
        )

    def summary(self) -> DataFrame:
        """Return totals per object key, with a rejection reason if it never passed validation."""
        reason = F.when(~F.bool_or("validated"), F.max("reason")).alias("reason")
        files = self._files.read().groupBy("object_key").agg(reason)
        counts = self._counts.read().groupBy("object_key")
        enriched_totals = (
            self.read()
            .groupBy("object_key")
            .agg(
                F.count("*").alias("enriched_rows"),
                F.sum("duration_ms").alias("total_listen_time"),
            )
        )
        return (
            files.join(
                counts.agg(F.sum("count").alias("listen_rows")), "object_key", "left"
            )
            .join(enriched_totals, "object_key", "left")
            .fillna(0, ["listen_rows", "enriched_rows"])
        )

    def _take_stock(self) -> DataFrame:
        """List the files in the landing folder with their ingestion and archive status."""

        def materialize(df: DataFrame, name: str) -> DataFrame:
            return store(df, f"{self.folder}/stock/{name}")

        listing = objects.list_files(self.spark, self._landing, materialize)
        moves = self.moves().join(listing, "path", "left_semi")
        is_archived = F.isnull("error")
        progress = moves.filter("left_behind")
        progress = progress.select(
            *_UPLOAD_KEY, "target_path", is_archived.alias("is_archived")
        )
        # Archive prefixes have increasing numbers, so ordering by length, then path, finds the latest copy.
        latest_target = F.max_by(
            "target_path", F.struct(F.length("target_path"), "target_path")
        )
        reused_paths = moves.groupBy("path").agg(latest_target.alias("other_path"))
        file_stats = objects.stat_files(listing, self._landing).dropna()
        inventory = file_stats.join(reused_paths, "path", "left").join(
            progress, _UPLOAD_KEY, "left"
        )
        derived_columns = {
            "object_key": path_to_key(F.col("path")),
            "is_stored": F.isnotnull("is_archived"),
        }
        return materialize(inventory.withColumns(derived_columns), "landed")

    def _last_of_batch(self, pending_files: DataFrame) -> list[str] | None:
        return (
            pending_files.orderBy("order")
            .limit(self._files_per_batch)
            .agg(F.max("order"))
            .first()[0]
        )

    def _validate(self, files: DataFrame, batch_number: int) -> DataFrame:
        """Validate the files and assign their archive paths.

        A reused path is archived under a batch-specific prefix. If the file is identical to the
        previous upload, it is rejected as `unchanged`.
        """
        is_reused = F.isnotnull("other_path")
        archive_prefix = F.when(is_reused, f"{ARCHIVED}-{batch_number}/").otherwise(
            f"{ARCHIVED}/"
        )
        target_path = F.concat(archive_prefix, "path").alias("target_path")
        move_requests = files.select("object_key", "path", "other_path", target_path)
        checked = with_verdict(csv_files.with_headers(move_requests, self._landing))
        compared = objects.compare_files(checked, self._landing, self._archive)
        reason = F.coalesce("reason", F.when(F.col("identical"), "unchanged"))
        return compared.withColumns({"reason": reason, "validated": reason.isNull()})

    def _finish(self, batch_number: int) -> None:
        def run_step(
            table: NumberedBatchTable, compute: Callable[[], DataFrame]
        ) -> None:
            store_once(self.spark, table.location(batch_number), table.schema, compute)

        files = read_table(
            self.spark, self._files.location(batch_number), _FILES_SCHEMA, "parquet"
        )
        enriched_table = NumberedBatchTable(
            self.spark, self._enriched, _ENRICHED_SCHEMA
        )
        # Count first to materialize the cache, so the joins are planned with the actual size.
        with cached(
            read_valid_listens(files, self._landing, _KEY_SCHEMA.names)
        ) as listens:
            run_step(self._counts, listens.groupBy("object_key").count)
            with ExitStack() as cache_stack:
                run_step(enriched_table, lambda: self._enrich(listens, cache_stack))
        run_step(
            self._moves,
            lambda: self._move(files.filter(F.col("size_bytes").isNotNull())),
        )
        log.info("Batch %d is stored and archived", batch_number)

    def _enrich(self, listens: DataFrame, cache_stack: ExitStack) -> DataFrame:
        songs = cache_stack.enter_context(referred_to(self._songs, listens, "track_id"))
        users = cache_stack.enter_context(referred_to(self._users, listens, "user_id"))
        return enrich(listens, songs, users)

    def _roll_up(self, batch_number: int) -> None:
        for table in (self._files, self._counts, self._moves):
            table.roll_up(batch_number)

    def _retry_moves(self, files: DataFrame) -> None:
        if not files.isEmpty():
            moved = store(
                self._move(files).filter("error IS NULL"), f"{self.folder}/stock/moved"
            )
            if not moved.isEmpty():
                moved.write.parquet(self._later_moves, mode="append")

    def _move(self, files: DataFrame) -> DataFrame:
        return objects.move_files(
            files.select(*_MOVE_REQUESTS_SCHEMA.names), self._landing, self._archive
        )
