"""Exact set similarity join that finds all pairs of users who play largely the same tracks.

Uses prefix filtering, with each user's tracks sorted by ascending popularity. Two similar users
share so many tracks that their first common track must fall in a prefix of both lists. Users are
joined only on these prefixes, so very popular tracks sort last and generate no candidates. See Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.operators.joins import lookup_join, fan_out_join
from tunetally.operators.plays import select_non_null
from tunetally.operators.ranking import number_rows, with_ordered_ids
from tunetally.scratch import materialize
from tunetally.sizing import materialize_for_size_stats

# Number of 64-bit words in each set's hashed bitmap, which gives an upper bound on overlap.
_BITMAP_WORDS = 8


def similar_listeners(
    listens: DataFrame, threshold: Fraction = Fraction(3, 10), min_tracks: int = 10
) -> DataFrame:
    """Return user pairs with Jaccard similarity >= `threshold` and >= `min_tracks` tracks each."""
    track_sets = _build_ordered_sets(listens, min_tracks)
    candidates = materialize(_find_candidate_pairs(track_sets, threshold), "candidates")

    def get_candidate_tracks(side: str) -> DataFrame:
        users = materialize_for_size_stats(candidates.select(side).distinct())
        user_tracks = track_sets.select(F.col("user_id").alias(side), "track_id")
        return lookup_join(user_tracks, users, side, "left_semi")

    overlap = F.col("shared_tracks")
    return (
        fan_out_join(
            materialize(get_candidate_tracks("smaller"), "tracks"),
            candidates,
            "smaller",
        )
        .join(get_candidate_tracks("larger"), ["larger", "track_id"])
        .groupBy("smaller", "larger", "sizes")
        .agg(F.count("*").alias("shared_tracks"))
        .filter(_meets_threshold(overlap, F.col("sizes"), threshold))
        .select(
            F.least("smaller", "larger").alias("user_a"),
            F.greatest("smaller", "larger").alias("user_b"),
            overlap,
            (overlap / (F.col("sizes") - overlap)).alias("jaccard"),
        )
    )


def _build_ordered_sets(listens: DataFrame, min_tracks: int) -> DataFrame:
    """Return user tracks with the set `size` and its count of more popular tracks (`remain`)."""
    user_tracks = materialize(
        select_non_null(listens, "user_id", "track_id").distinct(), "heard"
    )
    set_sizes = user_tracks.groupBy("user_id").agg(F.count("*").alias("size"))
    audiences = user_tracks.groupBy("track_id").agg(F.count("*").alias("audience"))
    # From here on, `track_id` is the track's index in ascending order of popularity.
    ordered_ids = with_ordered_ids(audiences, ["audience", "track_id"], "number").drop(
        "audience"
    )
    track_sets = lookup_join(user_tracks, ordered_ids, "track_id", "inner").withColumn(
        "track_id", F.col("number")
    )
    set_sizes = materialize_for_size_stats(
        set_sizes.filter(F.col("size") >= min_tracks)
    )
    track_sets = lookup_join(
        track_sets.drop("number"), set_sizes, "user_id", "inner", user_tracks
    )
    ranked = number_rows(track_sets, ["user_id"], ["track_id"])
    remaining = (F.col("size") - F.col("rank")).alias("remain")
    return materialize(ranked.select("track_id", "user_id", "size", remaining), "sets")


def _find_candidate_pairs(track_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share a prefix track and pass the positional and bitmap filters.

    Each bit that differs between two bitmaps implies a track that is in only one of the sets.
    """
    total_size = F.col("smaller_size") + F.col("larger_size")
    hamming_distance = sum(
        F.bit_count(F.col("smaller_bits")[word].bitwiseXOR(F.col("larger_bits")[word]))
        for word in range(_BITMAP_WORDS)
    )
    max_overlap = F.least(
        F.least("smaller_remain", "larger_remain") + 1,
        (total_size - hamming_distance) / 2,
    )
    return (
        _join_on_prefix(track_sets, threshold)
        .filter(
            "smaller_size < larger_size OR (smaller_size = larger_size AND smaller < larger)"
        )
        .filter(_meets_threshold(max_overlap, total_size, threshold))
        .select("smaller", "larger", total_size.alias("sizes"))
        .distinct()
    )


def _join_on_prefix(track_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join users on prefix tracks, which rank early enough to be the first one in common."""
    word, bit = (
        F.pmod(F.hash("track_id", F.lit(n)), F.lit(n)) for n in (_BITMAP_WORDS, 64)
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap_words = [
        F.bit_or(F.when(word == n, bit_mask).otherwise(0)) for n in range(_BITMAP_WORDS)
    ]
    bitmaps = track_sets.groupBy("user_id").agg(F.array(*bitmap_words).alias("bits"))

    max_overlap = F.col("remain") + 1
    size = F.col("size")
    prefixes = lookup_join(
        track_sets.filter(_meets_threshold(max_overlap, size + max_overlap, threshold)),
        bitmaps,
        "user_id",
        "inner",
    )
    larger = materialize(
        prefixes.select("track_id", "user_id", "size", "remain", "bits"), "prefixes"
    )
    # The smaller set gets a shorter prefix: matching a set at least as large takes more overlap.
    smaller = larger.filter(_meets_threshold(max_overlap, 2 * size, threshold))

    def alias_columns(df: DataFrame, side: str) -> DataFrame:
        return df.toDF(
            "track_id", side, f"{side}_size", f"{side}_remain", f"{side}_bits"
        )

    return fan_out_join(
        alias_columns(larger, "larger"), alias_columns(smaller, "smaller"), "track_id"
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold without division. `total_size` is the sum of both set sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )
