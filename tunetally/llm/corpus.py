"""Read a corpus from a directory containing one `<name>.parquet` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunetally.sizing import estimate_bytes

_SMALL_FILE_BYTES = 32 << 20


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the training documents."""
        return self._across_cores(self._table("documents"))

    def pages(self) -> DataFrame:
        """Read the raw web pages and their URLs."""
        return self._across_cores(self._table("pages"))

    def benchmark(self) -> DataFrame:
        """Read the benchmark items (`item_id`, `text`) that must not leak into training data."""
        return self._table("benchmark")

    def labels(self) -> DataFrame:
        """Read the binary (0 or 1) quality and toxicity labels for a subset of documents."""
        return self._table("labels")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def _across_cores(self, df: DataFrame) -> DataFrame:
        """Repartition a small single-file table, whose one row group would use only one core."""
        if estimate_bytes(df) <= _SMALL_FILE_BYTES and len(df.inputFiles()) == 1:
            return df.repartition(self.spark.sparkContext.defaultParallelism)
        return df
