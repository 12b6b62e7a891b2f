"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013). Each task runs the
updates over its own shard of the examples, and Spark averages the shards' states between passes.
Only this fixed-size state is collected to the driver. Scoring is a sparse dot product per
document and requires no shuffle.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tunetally.llm.batches import (
    release_memory,
    run_start_mask,
    slice_batches,
    with_computed_column,
)
from tunetally.llm.training import (
    MAX_EXAMPLES,
    SparseRows,
    build_count_matrix,
    labelled_sample,
    sigmoid,
)
from tunetally.llm.words import PUNCTUATION_SEPARATED, PUNCTUATION_DROPPED, tokenize

NUM_FEATURES = 1 << 19
# Non-hashed features: the intercept, and the fraction of words that repeat the previous word.
_INTERCEPT, _STUTTER, _RESERVED = 0, 1, 2
# Repetitive text has a few high-valued n-gram features, which the repetition feature must outweigh.
_REPETITION_SCALE = 3
_SHARD_BYTES = 3 << 20


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer with per-coordinate learning rates.

    Its state has two rows: each coordinate's adjusted gradient sum and sum of squared gradients.
    Training runs `passes` rounds, each averaging the shards' states after `epochs` local epochs.
    """

    alpha: float = 30.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.001
    passes: int = 2
    epochs: int = 4

    def weights(self, state: np.ndarray) -> np.ndarray:
        sums, squares = state
        soft_thresholded = sums - np.clip(sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, examples: pa.Table) -> np.ndarray:
        """Return the state after `epochs` epochs, each updating once per `text`/`label` pair."""
        rows = []
        for batch in slice_batches(examples.to_batches()):
            matrix = _extract_features(batch["text"])
            bounds = pairwise(
                np.searchsorted(matrix.rows, np.arange(matrix.height + 1))
            )
            for (start, stop), label in zip(bounds, batch["label"].to_pylist()):
                rows.append(
                    (matrix.columns[start:stop], matrix.values[start:stop], label)
                )
        sums, squares = state = state.copy()
        for columns, values, label in rows * self.epochs:
            old_sums = sums[columns]
            old_squares = squares[columns]
            weights = self.weights((old_sums, old_squares))
            gradient = (sigmoid((weights * values).sum()) - label) * values
            squares[columns] = new_squares = old_squares + gradient**2
            sigma = (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.alpha
            sums[columns] = old_sums + gradient - sigma * weights
        return state


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    ftrl: Ftrl = Ftrl(),
) -> np.ndarray:
    """Train on at most `max_examples` of the documents in `labels` and return the weights.

    See `labelled_sample` for null and duplicate handling. With no examples, every text scores 0.5.
    """
    examples = labelled_sample(docs, labels, label, max_examples)
    total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    text_hash = F.xxhash64("text")
    sharded = examples.withColumns(
        {
            "draw": text_hash,
            "shard": F.pmod(text_hash, math.ceil(total_bytes / _SHARD_BYTES)),
        }
    )
    state = np.zeros((2, NUM_FEATURES))
    for _ in range(ftrl.passes):
        state = _train_averaged_epoch(sharded, state, ftrl)
    return ftrl.weights(state)


def with_score(
    docs: DataFrame, weights: np.ndarray, output: str = "score"
) -> DataFrame:
    """Add the probability of label 1 as `output`, replacing any column of that name.

    The score uses the full `text` and no other column. Null and empty texts get the intercept-only
    score. All rows and other columns are preserved.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(_extract_features(texts).dot(broadcast_weights.value)))

    return with_computed_column(docs, "text", output, DoubleType(), score)


def _train_averaged_epoch(
    examples: DataFrame, state: np.ndarray, ftrl: Ftrl
) -> np.ndarray:
    """Train each shard from `state` and average each coordinate over the shards that updated it."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        sums, squares = ftrl.learn(broadcast_state.value, shard.sort_by("draw"))
        release_memory()
        updated = np.flatnonzero(squares != broadcast_state.value[1])
        return pa.table(
            {"feature": updated, "sums": sums[updated], "squares": squares[updated]}
        )

    shard_states = examples.groupBy("shard").applyInArrow(
        train_shard, "feature long, sums double, squares double"
    )
    means = (
        shard_states.groupBy("feature").agg(F.avg("sums"), F.avg("squares")).toArrow()
    )
    broadcast_state.unpersist()
    features, *columns = (column.to_numpy() for column in means.columns)
    averaged_state = state.copy()
    averaged_state[:, features] = columns
    return averaged_state


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return hashed unigram and bigram frequencies, square-rooted to normalize each row.

    Case is preserved and punctuation runs are tokens, since both help distinguish junk from prose.
    """
    words = tokenize(texts, PUNCTUATION_SEPARATED, lower=False)
    (unigram_rows, _), (bigram_rows, positions) = words.ngrams(1), words.ngrams(2)
    hashes = np.concatenate(
        [words.hashes, words.hash_ngrams(bigram_rows, positions, 2)]
    )
    feature_ids = np.maximum(hashes & np.uint64(NUM_FEATURES - 1), _RESERVED).astype(
        np.int64
    )
    is_word = (
        np.frombuffer(words.data.translate(PUNCTUATION_DROPPED), np.uint8)[words.starts]
        > 0
    )
    repeat_rows = unigram_rows[is_word][
        ~run_start_mask(unigram_rows[is_word], words.hashes[is_word])
    ]
    counts = build_count_matrix(
        np.concatenate([unigram_rows, bigram_rows, repeat_rows, np.arange(len(texts))]),
        np.concatenate(
            [
                feature_ids,
                np.full(len(repeat_rows), _STUTTER),
                np.full(len(texts), _INTERCEPT),
            ]
        ),
        len(texts),
    )
    frequencies = counts.values / np.maximum(words.counts, 1)[counts.rows]
    values = np.where(
        counts.columns == _STUTTER,
        _REPETITION_SCALE * frequencies,
        np.sqrt(frequencies / 2),
    )
    values[counts.columns == _INTERCEPT] = 1
    return SparseRows(counts.rows, counts.columns, values, len(texts))
