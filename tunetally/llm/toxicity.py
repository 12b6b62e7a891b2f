"""A toxicity classifier trained with counterfactual logit pairing to reduce identity bias.

Labelled data often mentions some groups mostly in abusive texts, so a naive model learns to treat
the identity terms themselves as toxic. Here each labelled text with identity terms is paired with
copies in which they are swapped or neutralised, and the loss includes the squared logit difference.
See Garg et al., "Counterfactual fairness in text classification through robustness" (2019).

The model is a logistic regression on cue features: words, stems and bigrams, selected in Spark,
that are more frequent in toxic texts. Weights are non-negative, so benign words can't offset abuse.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tunetally.llm.batches import as_strings, map_slices, with_computed_column
from tunetally.llm.training import (
    MAX_EXAMPLES,
    SparseRows,
    build_count_matrix,
    labelled_sample,
    sigmoid,
)
from tunetally.llm.words import PUNCTUATION_DROPPED, tokenize

# Groups of interchangeable identity terms. The first term in each is the neutral replacement.
IDENTITY_GROUPS = (
    (
        "local",
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "people",
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
    ),
    (
        "local",
        "african",
        "arab",
        "asian",
        "black",
        "chinese",
        "indian",
        "mexican",
        "white",
    ),
    (
        "people",
        "africans",
        "arabs",
        "asians",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    (
        "local",
        "bisexual",
        "gay",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("person", "boy", "girl", "man", "woman"),
    ("people", "boys", "gays", "girls", "lesbians", "men", "women"),
    ("local", "autistic", "blind", "deaf", "disabled", "elderly", "female", "male"),
)
MAX_CUES = 2000
_SWAPS = 3
_STEM_BYTES = (5, 7)
# Critical value of the G-test (likelihood-ratio test) at p = 0.01.
_MIN_G_STATISTIC = 6.63
_L1, _L2 = 0.15, 0.1
_STEPS, _STEP_SIZE = 400, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    cues: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _extract_cue_features(texts, self.cues).dot(self.weights)
                + self.intercept
            )
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_cues: int = MAX_CUES,
    pairing: float = 1.0,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
) -> ToxicityModel:
    """Train on up to `max_examples` labelled documents; `pairing` weights the logit pairing loss.

    Texts stay on the executors; only their features, for up to `max_cues` cues, are collected to
    the driver. See `labelled_sample` for null and duplicate handling. With no training examples,
    the model scores nothing as toxic.
    """
    examples = labelled_sample(docs, labels, label_col, max_examples)
    cues, strengths = _select_cues(examples, max_cues)

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = _extract_cue_features(batch["text"], cues)
        row_offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        columns = pa.ListArray.from_arrays(row_offsets, matrix.columns.astype(np.int32))
        values = pa.ListArray.from_arrays(row_offsets, matrix.values.astype(np.float32))
        metadata = batch.select(["example", "variant", "label"])
        return metadata.append_column("columns", columns).append_column(
            "values", values
        )

    schema = "example long, variant int, label double, columns array<int>, values array<float>"
    features = map_slices(
        generate_counterfactuals(examples, identity_groups), extract_features, schema
    ).toArrow()
    features = features.sort_by([("example", "ascending"), ("variant", "ascending")])
    return ToxicityModel(cues, *_fit(features, strengths, pairing))


def with_score(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add the probability that `text` is toxic as `output`, replacing any column of that name.

    The score is computed from the full text alone. Null and empty texts get the intercept-only
    score, which is the minimum. All rows and other columns are preserved.
    """
    return with_computed_column(docs, "text", output, DoubleType(), model.score)


def generate_counterfactuals(
    examples: DataFrame, identity_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each `example` as `variant` 0, plus counterfactuals if its `text` has identity terms.

    Variant 1 substitutes neutral terms; later variants substitute other terms from the same group.
    """
    replacements = {
        term: [neutral, *terms[i + 1 :], *terms[:i]]
        for neutral, *terms in identity_groups
        for i, term in enumerate(terms)
    }
    swap_map = F.create_map(
        *(F.lit(item) for entry in replacements.items() for item in entry)
    )
    tokens = F.regexp_extract_all("text", F.lit(r"\p{L}+|\P{L}+"), 0)
    variant = F.col("variant")

    def swap_identity_term(token: Column) -> Column:
        options = swap_map[F.lower(token)]
        swap_idx = 1 + F.pmod(
            F.hash("example", "variant"), F.greatest(F.size(options) - 1, F.lit(1))
        )
        return F.coalesce(
            F.get(options, F.when(variant == 1, 0).otherwise(swap_idx)), token
        )

    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    max_variant = F.when(
        F.arrays_overlap(words, F.map_keys(swap_map)), 1 + _SWAPS
    ).otherwise(0)
    with_ids = examples.withColumns(
        {"example": F.xxhash64("text"), "variant": max_variant}
    )
    variants = with_ids.withColumn("variant", F.explode(F.sequence(F.lit(0), variant)))
    swapped = F.array_join(F.transform(tokens, swap_identity_term), "")
    return variants.withColumn(
        "text", F.when(variant > 0, swapped).otherwise(F.col("text"))
    )


def _select_cues(examples: DataFrame, max_cues: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top toxic terms by G-statistic, and their smoothed log frequency ratios."""

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        text_idx, hashes = _hash_terms(batch["text"])
        terms = pa.array(hashes).dictionary_encode()
        matrix = build_count_matrix(text_idx, terms.indices.to_numpy(), len(batch))
        toxic = np.bincount(
            matrix.columns, batch["label"].to_numpy()[matrix.rows]
        ).astype(float)
        clean = np.bincount(matrix.columns) - toxic
        return pa.record_batch(
            {"term": terms.dictionary, "toxic": toxic, "clean": clean}
        )

    total, total_toxic = examples.agg(F.count("*"), F.sum("label")).first()
    if not total or total_toxic in (0, total):
        return np.zeros(0, np.int64), np.zeros(0)
    total_clean = total - total_toxic
    toxic = F.col("toxic")
    clean = F.col("clean")
    counts = map_slices(examples, count_terms, "term long, toxic double, clean double")
    counts = counts.groupBy("term").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(total_toxic - toxic, total_clean - clean)
        - _log_likelihood(F.lit(total_toxic), F.lit(total_clean))
    )
    log_ratio = F.log((toxic * total_clean / total_toxic + 1) / (clean + 1))
    scored = counts.select(
        "term", g_statistic.alias("evidence"), log_ratio.alias("strength")
    )
    significant = scored.filter(
        (F.col("strength") > 0) & (F.col("evidence") >= _MIN_G_STATISTIC)
    )
    top_terms = (
        significant.orderBy(F.desc("evidence"), "term").limit(max_cues).toArrow()
    )
    return top_terms["term"].to_numpy(), top_terms["strength"].to_numpy()


def _log_likelihood(*counts: Column) -> Column:
    return sum(F.when(n > 0, n * F.log(n / sum(counts))).otherwise(0.0) for n in counts)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every lowercased word, stem and bigram."""
    lowered = pc.utf8_lower(pa.array(as_strings(texts), pa.string()))
    words = tokenize(lowered, PUNCTUATION_DROPPED, lower=False)
    (word_rows, _), (bigram_rows, positions) = words.ngrams(1), words.ngrams(2)
    text_idx = [word_rows, bigram_rows]
    hashes = [words.hashes, words.hash_ngrams(bigram_rows, positions, 2)]
    for stem_bytes in _STEM_BYTES:
        word_idx, stem_hashes = words.hash_stems(stem_bytes)
        text_idx.append(word_rows[word_idx])
        hashes.append(stem_hashes)
    return np.concatenate(text_idx), np.concatenate(hashes).view(np.int64)


def _extract_cue_features(texts: pa.Array, cues: np.ndarray) -> SparseRows:
    """Return each text's cue counts, scaled to saturate towards 1 (more slowly in long texts)."""
    text_idx, hashes = _hash_terms(texts)
    cue_idx = pc.index_in(pa.array(hashes), pa.array(cues)).fill_null(-1).to_numpy()
    counts = build_count_matrix(
        text_idx[cue_idx >= 0], cue_idx[cue_idx >= 0], len(texts)
    )
    half_saturation = np.log2(2 + np.bincount(text_idx, minlength=len(texts)) / 1000)
    values = counts.values / (counts.values + half_saturation[counts.rows])
    return SparseRows(counts.rows, counts.columns, values, len(texts))


def _fit(
    features: pa.Table, strengths: np.ndarray, pairing: float
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the logit pairing penalty using projected Adam.

    Rows must be sorted so that variants follow their original. Features are scaled by cue strength,
    so the elastic-net penalty regularises weak cues the most.
    """
    column_lists = features["columns"].combine_chunks()
    num_features = len(strengths)
    columns = column_lists.flatten().to_numpy()
    values = (
        features["values"].combine_chunks().flatten().to_numpy() * strengths[columns]
    )
    matrix = SparseRows(
        pc.list_parent_indices(column_lists).to_numpy(), columns, values, len(features)
    )
    labels = features["label"].to_numpy()
    is_original = features["variant"].to_numpy() == 0
    original_idx = np.flatnonzero(is_original)[np.cumsum(is_original) - 1]

    parameters, moment1, moment2 = np.zeros((3, num_features + 1))
    total_toxic = labels[is_original].sum()
    parameters[-1] = np.log((total_toxic + 0.1) / (is_original.sum() - total_toxic + 1))
    for step in range(1, _STEPS + 1):
        weights = parameters[:-1]
        logits = matrix.dot(weights) + parameters[-1]
        pairing_grad = 2 * pairing / (1 + _SWAPS) * (logits - logits[original_idx])
        logit_grad = is_original * (sigmoid(logits) - labels)
        logit_grad += pairing_grad - np.bincount(
            original_idx, pairing_grad, len(logits)
        )
        gradient = np.append(
            matrix.transposed_dot(logit_grad, num_features) + _L1 + _L2 * weights,
            logit_grad.sum(),
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        parameters -= (
            _STEP_SIZE * (1 - step / _STEPS) * moment1 / (np.sqrt(moment2) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return parameters[:-1] * strengths, float(parameters[-1])
