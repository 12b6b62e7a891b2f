"""An append-only table with one small directory per batch and tiered compaction for fast reads.

Every `fan_in` batches are compacted into a rollup, every `fan_in` rollups into a larger one, and
so on. Directories per read and write amplification therefore grow logarithmically with the number
of batches. Data is immutable once written, and incomplete rollups are ignored.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunetally.sources import paths
from tunetally.sources.tables import empty_table, write_table

FAN_IN = 16


@dataclass(frozen=True)
class NumberedBatchTable:
    """A table of batches numbered consecutively from 1, each committed before the next starts."""

    spark: SparkSession
    path: str
    schema: StructType
    fan_in: int = FAN_IN

    def location(self, batch_id: int) -> str:
        """Return the Parquet output path for a batch."""
        return f"{self.path}/batch={batch_id}"

    def last(self) -> int:
        """Return the latest committed batch ID, or 0 if none, without listing all batches."""

        def is_missing(batch_id: int) -> bool:
            return not paths.is_complete(self.spark, self.location(batch_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(0, self.last())

    def roll_up(self, batch_id: int) -> None:
        """Write the rollups ending at a committed batch, skipping any that were already started."""
        for span in self._spans(batch_id):
            rollup_dir = self._roll_up_location(batch_id, span)
            if not paths.exists(self.spark, rollup_dir):
                df = self._read(batch_id - span, batch_id)
                write_table(df.hint("rebalance"), rollup_dir, "parquet")

    def _read(self, after_id: int, last_id: int) -> DataFrame:
        input_dirs = []
        while last_id > after_id:
            span, input_dir = 1, self.location(last_id)
            for rollup_span in self._spans(last_id):
                rollup_dir = self._roll_up_location(last_id, rollup_span)
                if rollup_span <= last_id - after_id and paths.is_complete(
                    self.spark, rollup_dir
                ):
                    span, input_dir = rollup_span, rollup_dir
            input_dirs.append(input_dir)
            last_id -= span
        if not input_dirs:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *input_dirs, recursiveFileLookup=True
        )

    def _spans(self, batch_id: int) -> Iterator[int]:
        """Yield the size, in batches, of each rollup ending at `batch_id`, smallest first."""
        span = self.fan_in
        while span <= batch_id and batch_id % span == 0:
            yield span
            span *= self.fan_in

    def _roll_up_location(self, last_id: int, span: int) -> str:
        return f"{self.path}-rolled-up/{last_id - span + 1}-{last_id}"
