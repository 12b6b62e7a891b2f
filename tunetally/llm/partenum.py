"""Shingle sets and their PartEnum signatures.

See Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (2006). Two similar sets differ
in few shingles. The shingle domain is split into enough partitions that at least one contains at
most `tolerance` differences. Each partition is subdivided into `parts`, and a set emits a signature
for every subset that omits `tolerance` parts. One of these subsets excludes all differences, so
both sets share that signature. The number of partitions depends on the sets' size band.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from tunetally.llm.batches import counts_to_offsets, group_positions, run_start_mask
from tunetally.llm.words import PUNCTUATION_ATTACHED, mix, tokenize

_BAND_RATIO = 1.6
# Extra partitions beyond the required minimum, per shingle and per set. They ensure similar sets
# share several signatures, so high-frequency signatures caused by boilerplate can be dropped.
_SPARE_SHARE, _SPARE_PARTITIONS = 0.02, 4


@dataclass(frozen=True)
class ShingleSets:
    """Each text's sorted, distinct shingle hashes in one flat array, with offsets in `bounds`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


@dataclass(frozen=True)
class Signatures:
    """Signature `hashes`, each with its set index and size band.

    Within a band, a set is guaranteed to share at least `promised` signatures with each similar
    set, provided the smaller of the two belongs to that band.
    """

    hashes: np.ndarray
    sets: np.ndarray
    bands: np.ndarray
    promised: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets of `shingle`-word shingles at a Jaccard threshold of `percent`."""

    shingle: int = 5
    percent: int = 80
    parts: int = 3
    tolerance: int = 1

    def __post_init__(self) -> None:
        if not (
            self.shingle > 0
            and 0 < self.percent <= 100
            and 0 <= self.tolerance < self.parts
        ):
            raise ValueError(f"Invalid parameters: {self}")

    @property
    def band_limits(self) -> list[int]:
        """The maximum set size in each band. Similar sets are at most one band apart."""
        limits = [4]
        ratio = max(_BAND_RATIO, 100 / self.percent)
        while limits[-1] < 1 << 30:
            limits.append(int(limits[-1] * ratio) + 1)
        return limits

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Build shingle sets. A text shorter than a shingle yields one, or none without words."""
        words = tokenize(texts, PUNCTUATION_ATTACHED, lower=True)
        lengths = np.clip(words.counts, 1, self.shingle)
        counts = words.counts - lengths + 1
        text_ids, positions = group_positions(counts)
        hashes = np.empty(len(text_ids), np.uint64)
        for length in set(lengths.tolist()):
            mask = lengths[text_ids] == length
            hashes[mask] = words.hash_ngrams(text_ids[mask], positions[mask], length)
        for start, stop in pairwise(counts_to_offsets(counts).tolist()):
            hashes[start:stop].sort()
        distinct_mask = run_start_mask(text_ids, hashes)
        sizes = np.bincount(text_ids[distinct_mask], minlength=len(counts))
        return ShingleSets(hashes[distinct_mask], counts_to_offsets(sizes))

    def are_similar(
        self, overlaps: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        return (overlaps > 0) & (
            100 * overlaps >= self.percent * (size + other_sizes - overlaps)
        )

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Compute the signatures of each set.

        A pair is matched in its smaller set's band, so a set may also emit for the band below.
        """
        limits = np.array(self.band_limits)
        sizes = sets.sizes
        own_band = np.searchsorted(limits, sizes)
        lowest_band = np.searchsorted(limits, -(-sizes * self.percent // 100))
        set_ids, band_offsets = group_positions(
            np.where(sizes > 0, own_band - lowest_band + 1, 0)
        )
        bands = own_band[set_ids] - band_offsets
        limits, sizes = limits[bands], sizes[set_ids]

        extra_partitions = (limits * _SPARE_SHARE).astype(int) + _SPARE_PARTITIONS
        partition_counts = (
            self._distance(limits, limits) // (self.tolerance + 1)
            + 1
            + extra_partitions
        )
        part_sums = self._part_contents(sets, set_ids, partition_counts)
        rows, partition_ids = group_positions(partition_counts)
        subsets = list(combinations(range(self.parts), self.parts - self.tolerance))
        projections = np.stack(
            [sum(part_sums[:, i] for i in subset) for subset in subsets], axis=1
        )
        projection_ids = ((bands[rows] << 32) + partition_ids)[:, None] * len(
            subsets
        ) + np.arange(len(subsets))

        # Empty projections collide across unrelated sets. Skip them when a mismatch on every
        # non-empty projection would require more differences than a similar set can have.
        mismatch_cost = np.minimum(
            sum(np.sign(part_sums.T).astype(int)), self.tolerance + 1
        )
        guaranteed_matches = np.bincount(rows, mismatch_cost, len(set_ids)).astype(
            int
        ) - self._distance(sizes, limits)
        emitted = np.flatnonzero(
            (projections != 0) | (guaranteed_matches <= 0)[rows, None]
        )
        hashes = mix(
            projections.ravel()[emitted]
            + projection_ids.ravel()[emitted].astype(np.uint64)
        )
        rows = rows[emitted // len(subsets)]
        return Signatures(
            hashes, set_ids[rows], bands[rows], np.maximum(guaranteed_matches, 1)[rows]
        )

    def _distance(self, sizes: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Bound the Hamming distance to a similar set, given the smaller set is within `limits`."""
        slack = 100 - self.percent
        distance_to_smaller = (sizes + limits) * slack // (100 + self.percent)
        return np.where(
            sizes > limits, distance_to_smaller, sizes * slack // self.percent
        )

    def _part_contents(
        self, sets: ShingleSets, set_ids: np.ndarray, partition_counts: np.ndarray
    ) -> np.ndarray:
        """Sum the shingle hashes in each part, with one row per partition of each given set."""
        rows, positions = group_positions(sets.sizes[set_ids])
        hashes = sets.hashes[sets.bounds[set_ids][rows] + positions]
        part_counts = partition_counts * self.parts
        part_ids = ((hashes >> 32) * part_counts.astype(np.uint64)[rows] >> 32).astype(
            np.int64
        )
        part_sums = np.zeros(part_counts.sum(), np.uint64)
        np.add.at(part_sums, counts_to_offsets(part_counts)[rows] + part_ids, hashes)
        return part_sums.reshape(-1, self.parts)
