"""The ingest workflow: from upload notifications to the serving tables and the archive.

    notifications -> validate -> enrich -> summarise -> publish both results -> archive

Every stage is idempotent and reads only persisted state, so a run can resume from any point.
"""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.text import path_in_bucket
from tunetally.operators.enrichment import enrich
from tunetally.operators.manifest import ARCHIVED, REJECTED
from tunetally.operators.notifications import announced_files, file_events
from tunetally.operators.validation import read_valid_listens, validate_files
from tunetally.plans.archival import archive_files
from tunetally.plans.file_versions import (
    reconcile_with_previous_runs,
    build_initial_entries,
)
from tunetally.plans.intake import store_dead_letters
from tunetally.plans.ledger import STAGES, Ledger
from tunetally.plans.results import GENRE_STATS, TOP_SONGS
from tunetally.plans.scopes import FILE_ORDER, SCOPES
from tunetally.schemas import FILE_ID
from tunetally.scratch import cached, materialize
from tunetally.sources import paths
from tunetally.sources.objects import stat_files

log = logging.getLogger(__name__)

_ITEM_COUNTS = {GENRE_STATS.name: "genre_items", TOP_SONGS.name: "song_items"}


@dataclass(frozen=True)
class Locations:
    """The workflow's storage paths. `landing` and `archive` contain one folder per bucket."""

    landing: str
    output: str
    serving: str
    archive: str


@dataclass(frozen=True)
class Options:
    """Configuration for the ingest workflow.

    scope: `day` serves full daily KPIs; `file` serves those of the latest file for each key.
    decode_keys: form-decode the announced keys before looking up their files.
    resolve_keys: decode a key only if its raw form matches no known file.
    separate_rejected: archive files with an invalid header separately, under `rejected/`.
    retries, retry_delay_seconds: the retry limit for a failed stage and the delay between attempts.
    """

    scope: str = "day"
    decode_keys: bool = False
    separate_rejected: bool = False
    retries: int = 3
    retry_delay_seconds: float = 300
    resolve_keys: bool = False


class Ingest:
    """The workflow for one set of locations. Only one instance may run on them at a time.

    Files are applied in order of modification time. If copying has reset those timestamps,
    `inventory` supplies the original `modified_at` for each `bucket` and `object_key`.
    """

    def __init__(
        self,
        songs: DataFrame,
        users: DataFrame,
        locations: Locations,
        options: Options = Options(),
        inventory: DataFrame | None = None,
    ):
        spark = songs.sparkSession
        output_paths = [locations.output, locations.serving, locations.archive]
        paths.require_no_overlap(spark, locations.landing, output_paths)
        self._songs = songs
        self._users = users
        self._locations = locations
        self._options = options
        self._inventory = inventory
        self.scope = SCOPES[options.scope](spark, locations.output, locations.serving)
        self.ledger = Ledger(spark, f"{locations.output}/ledger")

    def run(
        self, messages: DataFrame, stop_after: str = STAGES[-1], replay: bool = False
    ) -> list[str]:
        """Resume any interrupted run, then process the unconsumed `messages`.

        Returns the executed stages, or an empty list if there was nothing to do. `stop_after`
        pauses the run after that stage, for instance to inspect results before publishing.
        With `replay`, consumed messages are also reprocessed, without ingesting any file twice.
        """
        target_stages = STAGES[: STAGES.index(stop_after) + 1]
        run = self.ledger.last_run()
        completed_stages = self._advance(run, target_stages)
        if not self.ledger.stages_left(run) and (
            run := self.ledger.claim(messages, replay)
        ):
            completed_stages += self._advance(run, target_stages)
        return completed_stages

    def announced(self, messages: DataFrame) -> DataFrame:
        """Return the resolved `bucket` and `object_key` of each file referenced by `messages`."""
        if not self._options.resolve_keys:
            return announced_files(messages, self._options.decode_keys)
        keys = file_events(messages).select(*FILE_ID.names, "decoded_key").distinct()
        known = (
            self.ledger.finished_files()
            .dropna(subset="modified_at")
            .select(*FILE_ID.names)
        )
        if self._inventory is not None:
            known = known.union(self._inventory.select(*FILE_ID.names))
        known = known.distinct().withColumn("is_known", F.lit(True))
        raw_paths = keys.withColumn(
            "path", path_in_bucket(F.col("bucket"), F.col("object_key"))
        )
        stats = stat_files(raw_paths, self._locations.landing).join(
            known, FILE_ID.names, "left"
        )
        decoded = F.when(
            F.isnull("is_known") & F.isnull("size_bytes"), F.col("decoded_key")
        )
        resolved = stats.withColumn("object_key", F.coalesce(decoded, "object_key"))
        return resolved.select(*FILE_ID.names).distinct()

    def replay_report(self, messages: DataFrame, first_run: int) -> DataFrame:
        """Report the outcome of each file in `messages` for the runs from `first_run` onwards.

        The status is `kept`, `replaced`, `recovered`, `rejected` or `missing`.
        """
        status = F.col("status")
        outcome = (
            F.when(F.isnull("modified_at"), "missing")
            .when((status != "rejected") & (F.col("run") < first_run), "kept")
            .when(status == "published", "recovered")
            .otherwise(status)
        )
        entries = self.ledger.read().join(
            self.announced(messages), FILE_ID.names, "left_semi"
        )
        counts = [
            F.zeroifnull(name).alias(name) for name in ("listen_rows", "enriched_rows")
        ]
        return entries.select(*FILE_ID.names, outcome.alias("status"), *counts)

    def _advance(self, run: int, target_stages: tuple[str, ...]) -> list[str]:
        stages = [
            stage for stage in self.ledger.stages_left(run) if stage in target_stages
        ]
        for stage in stages:
            self._run_with_retries(run, stage)
            log.info("Run %d: %s is done", run, stage)
        return stages

    def _run_with_retries(self, run: int, stage: str) -> None:
        run_stage = {
            "validate": self._validate,
            "enrich": self._enrich,
            "summarise": self._summarise,
            "publish_genre_stats": self._publish_genre_stats,
            "publish_top_songs": self._publish_top_songs,
            "archive": self._archive,
        }[stage]
        for retries_left in range(self._options.retries, -1, -1):
            try:
                self.ledger.record(run, stage, run_stage(run))
                return
            except Exception:
                if not retries_left:
                    raise
                log.exception(
                    "Run %d: %s failed; %d retries left", run, stage, retries_left
                )
                time.sleep(self._options.retry_delay_seconds)

    def _validate(self, run: int) -> DataFrame:
        """Validate files, accepting each upload once. Missing files are retried if re-announced."""
        messages = self.ledger.claimed_messages(run)
        landing = self._locations.landing
        store_dead_letters(messages, f"{self._locations.output}/rejects")
        files = validate_files(self.announced(messages), landing)
        if self._inventory is None:
            files = files.withColumn("modified_at", F.col("stored_at"))
        else:
            modified_times = self._inventory.select(*FILE_ID.names, "modified_at")
            files = files.join(modified_times, FILE_ID.names, "left")
            files = files.withColumn(
                "modified_at", F.coalesce("modified_at", "stored_at")
            )
        entries = build_initial_entries(
            files, REJECTED if self._options.separate_rejected else ARCHIVED
        )
        if run == 1:
            return entries
        previous = self.ledger.finished_files()
        return reconcile_with_previous_runs(
            entries, previous, run, landing, self._locations.archive
        )

    def _enrich(self, run: int) -> DataFrame:
        """Enrich the listens of the accepted files.

        Counting first populates the cache, so the joins are planned with accurate size statistics.
        """
        files = self.ledger.files_after(run, "validate")
        accepted = files.filter("status = 'accepted'")
        self.scope.retire(run, accepted.filter("replaces").select(*FILE_ID.names))
        with cached(
            read_valid_listens(accepted, self._locations.landing, FILE_ORDER.names)
        ) as listens:
            files = materialize(_with_row_count(files, "listen_rows", listens), "files")
            enriched = self.scope.store_enriched(
                run, enrich(listens, self._songs, self._users)
            )
        return _with_row_count(files, "enriched_rows", enriched)

    def _summarise(self, run: int) -> DataFrame:
        files = self.ledger.files_after(run, "enrich")
        for result_name, result_df in self.scope.summarise(run).items():
            files = _with_row_count(files, _ITEM_COUNTS[result_name], result_df)
        return files

    def _publish_genre_stats(self, run: int) -> DataFrame:
        self.scope.publish(run, GENRE_STATS)
        return self.ledger.files_after(run, "summarise")

    def _publish_top_songs(self, run: int) -> DataFrame:
        self.scope.publish(run, TOP_SONGS)
        files = self.ledger.files_after(run, "publish_genre_stats")
        final_status = F.when(F.col("replaces"), "replaced").otherwise("published")
        status = F.when(F.col("status") == "accepted", final_status).otherwise(
            F.col("status")
        )
        return files.withColumn("status", status)

    def _archive(self, run: int) -> DataFrame:
        """Archive only the files read during validation; later arrivals are still unprocessed."""
        files = self.ledger.files_after(run, "publish_top_songs")
        moves = archive_files(
            files.filter(F.col("size_bytes").isNotNull()),
            self._locations.landing,
            self._locations.archive,
            zone=F.col("archive_zone"),
        ).withColumnRenamed("error", "archive_error")
        archive_cols = ["archive_key", "archive_error", "left_behind"]
        moves = moves.select(*FILE_ID.names, *archive_cols)
        return files.drop(*archive_cols).join(moves, FILE_ID.names, "left")


def _with_row_count(files: DataFrame, count_col: str, df: DataFrame) -> DataFrame:
    """Set `count_col` to each accepted file's row count in `df`."""
    counted = files.join(df.groupBy(*FILE_ID.names).count(), FILE_ID.names, "left")
    count = F.when(F.col("status") == "accepted", F.zeroifnull("count")).otherwise(
        F.col(count_col)
    )
    return counted.withColumn(count_col, count).drop("count")
