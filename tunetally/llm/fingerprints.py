"""Order MinHash fingerprints, whose similarity decreases with the edit distance between texts.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Repeated k-mers are
numbered by occurrence so that they count as distinct elements. Each fingerprint slot selects the
smallest few elements under its own ordering, sorts them by text position and hashes the tuple.
Unlike plain MinHash, the result is therefore sensitive to moved or repeated passages.

The orderings are rotations of a single hash ring: each slot starts at its own point on the ring and
takes the following elements, so a text is sorted once rather than once per slot. The computation is
a single column expression and requires no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.llm.columns import (
    indexes,
    let,
    null_to_empty,
    pack,
    unpack_hash,
    unpack_position,
)

WORDS = r"\S+"
CHARACTERS = r"(?s)."


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of `slots` tuples of `tuple_size` k-mers, each `k` consecutive matches of `unit`.

    For writing systems without spaces, use `CHARACTERS` as the unit and a larger `k`.
    """

    k: int = 2
    tuple_size: int = 2
    slots: int = 64
    unit: str = WORDS

    def __call__(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text as an array of `slots` integers.

        A text with fewer than `k` units is treated as one k-mer. Null, empty and blank texts share
        the fingerprint of the empty k-mer.
        """
        units = F.regexp_extract_all(null_to_empty(text), F.lit(self.unit), 0)
        return self._signature(let(units, self._kmers))

    def _kmers(self, units: Column) -> Column:
        count = F.size(units) - self.k + 1
        kmers = F.transform(
            indexes(count),
            lambda i: F.xxhash64(*(units[i + offset] for offset in range(self.k))),
        )
        return F.when(count > 0, kmers).otherwise(F.array(F.xxhash64(units)))

    def _signature(self, kmers: Column) -> Column:
        points = [-(1 << 63) + (slot << 64) // self.slots for slot in range(self.slots)]

        def hash_slot(ring: Column, point: Column) -> Column:
            def get_kmer(index: Column) -> Column:
                packed = ring[index % F.size(ring)]
                return F.struct(
                    unpack_position(packed), unpack_hash(packed).alias("kmer")
                )

            start = _count_below(ring, point, F.size(ring))
            ring_indexes = let(
                start, lambda index: F.sequence(index, index + self.tuple_size - 1)
            )
            return F.hash(
                point, F.sort_array(F.transform(ring_indexes, get_kmer))["kmer"]
            )

        return let(
            F.sort_array(
                let(F.sort_array(F.transform(kmers, pack)), _number_occurrences)
            ),
            lambda ring: F.transform(
                F.lit(points), lambda point: hash_slot(ring, point)
            ),
        )


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    sketch: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add or replace the `output` column with a fingerprint computed independently for each row."""
    return docs.withColumn(output, sketch(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots in which two fingerprints match, from 0 to 1."""
    matches = F.zip_with(left, right, lambda x, y: (x == y).cast("int"))
    return F.aggregate(matches, F.lit(0), lambda acc, x: acc + x) / F.size(left)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per slot."""
    digits = F.transform(
        fingerprint, lambda slot: F.right(F.lpad(F.hex(slot), 16, "0"), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


def _number_occurrences(ordered: Column) -> Column:
    """Rehash each packed k-mer with its occurrence number. The input must be sorted."""

    def rehash(packed: Column, index: Column) -> Column:
        kmer = unpack_hash(packed)
        prior_count = index - _count_below(ordered, pack(packed, F.lit(0)), index)
        is_repeat = unpack_hash(F.get(ordered, index - 1)) == kmer
        occurrence = F.when(is_repeat, prior_count).otherwise(0)
        return pack(F.xxhash64(kmer, occurrence), unpack_position(packed))

    return F.transform(ordered, rehash)


def _count_below(ordered: Column, value: Column, max_count: Column) -> Column:
    """Count the elements of a sorted array that are less than `value`, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(ordered, candidate - 1) < value, candidate).otherwise(count)

    top_bit = F.log2(max_count + 0.5).cast("int")
    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step)
