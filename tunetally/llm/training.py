"""Shared sampling and sparse matrix utilities for training the text classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.llm.columns import null_to_empty
from tunetally.llm.joins import broadcast_or_salted_join
from tunetally.scratch import materialize

MAX_EXAMPLES = 20_000
_FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` falls in the 20% held-out test split."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `text` and `label` for up to `max_examples` labelled documents, sampled by ID hash.

    Rows with a null ID or label are dropped, and null text is treated as empty. Duplicate texts
    are collapsed into one row with their mean label.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).dropna()
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    doc_labels = matched_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sample = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples), "drawn"
    )
    texts = broadcast_or_salted_join(
        docs.select("doc_id", null_to_empty("text").alias("text")), sample, "doc_id"
    )
    return materialize(
        texts.groupBy("text").agg(F.avg("label").alias("label")), "examples"
    )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format with `height` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_dot(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_columns
        )


def build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> SparseRows:
    """Build a sparse matrix of (row, column) pair counts, sorted by row and column."""
    packed_coords, counts = np.unique(
        rows << 32 | columns.astype(np.int64), return_counts=True
    )
    return SparseRows(packed_coords >> 32, packed_coords & 0xFFFFFFFF, counts, num_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))
