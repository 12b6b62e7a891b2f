"""Checkpointed progress of the ingest workflow: all the state needed for a restart.

A *run* begins by claiming the messages that no run has claimed yet. After each stage it writes one
ledger row per announced file. Its messages count as consumed once its last stage is recorded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.operators.joins import lookup_join
from tunetally.operators.ranking import get_latest_records
from tunetally.operators.validation import VERDICT
from tunetally.schemas import (
    FILE_ID,
    BOOLEAN,
    LONG,
    QUEUE_MESSAGES,
    STRING,
    TIMESTAMP,
    schema,
)
from tunetally.sources import paths
from tunetally.sources.tables import (
    empty_table,
    read_table,
    conform_to_schema,
    write_table,
)

STAGES = (
    "validate",
    "enrich",
    "summarise",
    "publish_genre_stats",
    "publish_top_songs",
    "archive",
)

COUNTS = schema(listen_rows=LONG, enriched_rows=LONG, genre_items=LONG, song_items=LONG)
# An `accepted` file ends as `published`, or as `replaced` if it `replaces` an earlier upload. The
# other states are `rejected`, and `kept` for an upload that leaves the earlier rows unchanged.
ENTRY = schema(
    FILE_ID,
    VERDICT,
    COUNTS,
    status=STRING,
    replaces=BOOLEAN,
    modified_at=TIMESTAMP,
    archive_zone=STRING,
    archive_key=STRING,
    archive_error=STRING,
    left_behind=BOOLEAN,
)


class Ledger:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._messages = f"{folder}/messages"
        self._files = f"{folder}/files"

    def last_run(self) -> int:
        """Return the latest run number, or 0 if no run has started yet."""
        return paths.get_latest_complete_version(self._spark, self._messages, "run=")

    def stages_left(self, run: int) -> list[str]:
        if run == 0:
            return []
        return [
            s for s in STAGES if not paths.is_complete(self._spark, self._path(run, s))
        ]

    def claim(self, messages: DataFrame, replay: bool = False) -> int | None:
        """Start a run with the unconsumed `messages`, or with all of them if `replay` is set.

        Returns the run number, or None if there are no messages to claim.
        """
        pending = messages.select(*QUEUE_MESSAGES.names)
        if not replay:
            pending = lookup_join(
                pending, self.consumed_messages(), "message_id", "left_anti"
            )
        if pending.isEmpty():
            return None
        run = self.last_run() + 1
        write_table(pending, f"{self._messages}/run={run}", "parquet")
        return run

    def claimed_messages(self, run: int) -> DataFrame:
        return read_table(
            self._spark, f"{self._messages}/run={run}", QUEUE_MESSAGES, "parquet"
        )

    def consumed_messages(self) -> DataFrame:
        """Return each `message_id` from finished runs. These are safe to delete from the queue."""
        id_schema = schema(message_id=STRING)
        last_finished = self._last_finished_run()
        if last_finished == 0:
            return empty_table(self._spark, id_schema)
        claimed = read_table(
            self._spark, self._messages, schema(id_schema, run=LONG), "parquet"
        )
        return (
            claimed.filter(F.col("run") <= last_finished)
            .select("message_id")
            .distinct()
        )

    def record(self, run: int, stage: str, files: DataFrame) -> None:
        """Checkpoint the state of a run's files after `stage`, marking that stage as complete."""
        write_table(conform_to_schema(files, ENTRY), self._path(run, stage), "parquet")

    def files_after(self, run: int, stage: str) -> DataFrame:
        return read_table(self._spark, self._path(run, stage), ENTRY, "parquet")

    def finished_files(self) -> DataFrame:
        """Return the final entries of all finished runs, each with its `run`."""
        entry_schema = schema(ENTRY, run=LONG)
        last_finished = self._last_finished_run()
        if last_finished == 0:
            return empty_table(self._spark, entry_schema)
        df = read_table(
            self._spark, f"{self._files}/stage={STAGES[-1]}", entry_schema, "parquet"
        )
        return df.filter(F.col("run") <= last_finished)

    def read(self) -> DataFrame:
        """Return the latest entry for each announced file, with its `run` and `stage`."""
        entries = self.finished_files().withColumn("stage", F.lit(STAGES[-1]))
        run = self.last_run()
        pending_stages = self.stages_left(run)
        if 0 < len(pending_stages) < len(STAGES):
            stage = STAGES[-len(pending_stages) - 1]
            progress = {"run": F.lit(run).cast(LONG), "stage": F.lit(stage)}
            entries = entries.unionByName(
                self.files_after(run, stage).withColumns(progress)
            )
        return get_latest_records(entries, FILE_ID.names, ["run"])

    def _last_finished_run(self) -> int:
        run = self.last_run()
        return run - 1 if self.stages_left(run) else run

    def _path(self, run: int, stage: str) -> str:
        return f"{self._files}/stage={stage}/run={run}"
