"""Exact top-k track similarity by audience overlap.

Counting a listener's track pairs is quadratic in their track count, so one shared account or bot
can make it prohibitively expensive. To handle this skew, no pairs are generated for the heaviest
listeners. Each is instead assigned one bit in a mask on the tracks they played, and their
contribution to an overlap is the number of bits set in both masks:

* Track pairs that share an unmasked listener are found by counting, then the common bits are added.
* Among tracks that share only masked listeners with a track, those with the smallest audiences are
  the most similar. Only a few candidates per mask can therefore reach any track's top k.
"""

import math
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetally.discovery.overlaps import find_top_overlaps
from tunetally.operators.joins import lookup_join
from tunetally.operators.plays import select_non_null
from tunetally.operators.ranking import number_rows, top_k
from tunetally.schemas import INT, LONG
from tunetally.scratch import materialize
from tunetally.sizing import repartition_by_keys, get_task_count

_WORD_BITS = 64
_PAIR_COLUMNS = ["a", "b", "sizes"]


def similar_tracks(
    listens: DataFrame,
    k: int = 10,
    min_shared: int = 2,
    tile: int = 500,
    mask_bits: int = 256,
) -> DataFrame:
    """Return each track's top `k` Jaccard matches that share at least `min_shared` listeners.

    Heavy listeners have more than `tile` tracks. The heaviest `mask_bits` go in the bitmask; the
    rest are counted normally, in tiles of that size. Neither setting affects the result.
    """
    user_tracks = materialize(
        select_non_null(listens, "user_id", "track_id").distinct(), "heard"
    )
    track_counts = materialize(user_tracks.groupBy("user_id").count(), "breadths")
    heavy_users = number_rows(
        track_counts.filter(F.col("count") > tile), [], [F.desc("count"), "user_id"]
    )
    num_bits = min(heavy_users.count(), mask_bits)
    words = range(math.ceil(num_bits / _WORD_BITS))
    assignments = heavy_users.select(
        "user_id",
        F.when(F.col("rank") <= num_bits, F.col("rank") - 1).cast(INT).alias("bit"),
        F.ceil(F.col("count") / tile).alias("tiles"),
    )
    tagged_listens = lookup_join(
        user_tracks, materialize(assignments, "roles"), "user_id"
    ).fillna(1, ["tiles"])

    audiences = _aggregate_audiences(tagged_listens, words).filter(
        F.col("audience") >= min_shared
    )
    tracks = materialize(
        number_rows(audiences, [], ["audience", "track_id"], "id"), "ids"
    )
    unmasked_listens = lookup_join(
        tagged_listens.filter("bit IS NULL"), tracks, "track_id", "inner", user_tracks
    )
    sum_of_squares = F.zeroifnull(F.sum(F.col("count") ** 2))
    masked_users = heavy_users.filter(F.col("rank") <= num_bits)
    estimated_pairs = (
        int(
            track_counts.agg(sum_of_squares).first()[0]
            - masked_users.agg(sum_of_squares).first()[0]
        )
        // 2
    )
    overlaps = find_top_overlaps(
        _build_tile_pairs(unmasked_listens), tracks, estimated_pairs, min_shared, k
    )
    if num_bits >= min_shared:
        overlaps = overlaps.unionByName(_masked_overlaps(tracks, words, min_shared, k))

    # Ties are broken by the original track id, so keep all tied candidates until it is joined back.
    similarity_rank = F.rank().over(Window.partitionBy("a").orderBy(F.desc("jaccard")))
    candidates = (
        repartition_by_keys(overlaps, "a", like=listens)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared"))
        .withColumn("jaccard", F.col("shared") / (F.col("sizes") - F.col("shared")))
        .withColumn("place", similarity_rank)
        .filter(F.col("place") <= k)
    )
    id_lookup = tracks.select("id", "track_id")
    with_track_ids = candidates.join(id_lookup.toDF("b", "similar_track_id"), "b")
    top_matches = top_k(
        with_track_ids, ["a"], [F.desc("jaccard"), "similar_track_id"], k
    )
    return top_matches.join(id_lookup.toDF("a", "track_id"), "a").select(
        "track_id",
        "rank",
        "similar_track_id",
        F.col("shared").alias("shared_listeners"),
        "jaccard",
    )


def _aggregate_audiences(tagged_listens: DataFrame, words: range) -> DataFrame:
    """Compute each track's `audience` size and the `mask` of its heavy listeners."""
    mask = [
        F.bit_or(F.when(_word_index() == word, _shift_to_bit(1)).otherwise(0))
        for word in words
    ]
    return tagged_listens.groupBy("track_id").agg(
        F.count("*").alias("audience"),
        F.array(*mask).cast("array<bigint>").alias("mask"),
    )


def _build_tile_pairs(unmasked_listens: DataFrame) -> DataFrame:
    """Build track lists `xs` to pair with `ys`, or with themselves, and their `listeners` count.

    Identical tiles are aggregated across listeners. Each pair of a listener's tiles is joined once.
    The join key includes both tile indices, which spreads a heavy listener's pairs across tasks.
    """
    tile = F.pmod(F.xxhash64("id"), "tiles").alias("tile")
    track_ids = F.sort_array(F.collect_list("id")).alias("xs")
    tiles = materialize(
        unmasked_listens.groupBy("user_id", "tiles", tile).agg(track_ids), "tiles"
    )
    intra_tile = tiles.groupBy("xs").agg(F.count("*").alias("listeners"))

    other_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    replicated_tiles = tiles.filter("tiles > 1").select(
        "user_id", "tile", other_tile, "xs"
    )
    lower = replicated_tiles.filter("tile < other").toDF("user_id", "low", "high", "xs")
    upper = replicated_tiles.filter("tile > other").toDF("user_id", "high", "low", "ys")
    cross_tile = lower.join(upper.hint("merge"), ["user_id", "low", "high"])
    tile_pairs = intra_tile.unionByName(
        cross_tile.select("xs", "ys", F.lit(1).alias("listeners")), True
    )
    return tile_pairs.repartition(
        get_task_count(unmasked_listens.sparkSession), "xs", "ys"
    )


def _masked_overlaps(
    tracks: DataFrame, words: range, min_shared: int, k: int
) -> DataFrame:
    """Find candidates that could reach each track's top `k` through masked listeners alone.

    Each step keeps `k + 1` rows because a track may be among its own top candidates.
    """
    eligible = tracks.filter(_common_bits("mask", "mask", words) >= min_shared)
    smallest_per_mask = top_k(eligible, ["mask"], ["audience", "id"], k + 1)
    num_shards = math.isqrt(get_task_count(tracks.sparkSession)) + 1
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    candidates = (
        _explode_mask_bits(smallest_per_mask, words)
        .select("bit", "mask", "id", "audience", all_shards)
        .toDF("bit", "mask_b", "b", "audience_b", "shard")
    )
    masks = _explode_mask_bits(eligible.select("mask").distinct(), words)
    masks = masks.withColumn("shard", F.pmod(F.hash("mask"), F.lit(num_shards)))
    matches = (
        masks.repartition(get_task_count(tracks.sparkSession), "bit", "shard")
        .join(candidates.hint("merge"), ["bit", "shard"])
        .filter(_is_lowest_common_bit("mask", "mask_b", words))
        .select(
            "mask",
            "b",
            "audience_b",
            _common_bits("mask", "mask_b", words).alias("shared"),
        )
        .filter(F.col("shared") >= min_shared)
    )
    top_matches = top_k(matches, ["mask", "shared"], ["audience_b", "b"], k + 1)
    join_key = F.col("mask").cast("string")
    query_tracks = eligible.withColumn("mask", join_key)
    return (
        lookup_join(
            query_tracks, top_matches.withColumn("mask", join_key), "mask", "inner"
        )
        .withColumns(
            {"a": F.col("id"), "sizes": F.col("audience") + F.col("audience_b")}
        )
        .filter("a != b")
        .select(*_PAIR_COLUMNS, "shared")
    )


def _explode_mask_bits(df: DataFrame, words: range) -> DataFrame:
    """Explode each row into one row per `bit` set in its mask."""
    exploded = df.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS * len(words) - 1)))
    )
    return exploded.filter(
        F.get("mask", _word_index()).bitwiseAND(_shift_to_bit(1)) != 0
    )


def _common_word(left_col: str, right_col: str, word: int) -> Column:
    return F.col(left_col)[word].bitwiseAND(F.col(right_col)[word])


def _common_bits(left_col: str, right_col: str, words: range) -> Column:
    counts = [F.bit_count(_common_word(left_col, right_col, word)) for word in words]
    return reduce(add, counts, F.lit(0).cast(LONG))


def _is_lowest_common_bit(left_col: str, right_col: str, words: range) -> Column:
    """Check whether `bit` is the lowest bit set in both masks, to deduplicate the per-bit join."""

    def lower_bits_mask(word: int) -> Column:
        bit_word = _word_index()
        return (
            F.when(bit_word > word, -1)
            .when(bit_word == word, F.bitwise_not(_shift_to_bit(-1)))
            .otherwise(0)
        )

    return reduce(
        and_,
        [
            _common_word(left_col, right_col, w).bitwiseAND(lower_bits_mask(w)) == 0
            for w in words
        ],
    )


def _word_index() -> Column:
    return (F.col("bit") / _WORD_BITS).cast(INT)


def _shift_to_bit(pattern: int) -> Column:
    return F.call_function(
        "shiftleft", F.lit(pattern).cast(LONG), F.col("bit") % _WORD_BITS
    )
