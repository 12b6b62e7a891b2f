"""Test similarity, duplicate detection and graph jobs against brute-force references."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tests.building import at, make_dataframe, write_dataset
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
)
from tunetally import Dataset, schemas
from tunetally.discovery import queries
from tunetally.discovery import similar_listeners as listener_overlap
from tunetally.discovery import similar_tracks as audience_overlap
from tunetally.discovery.recordings import link_recordings
from tunetally.discovery.similar_listeners import similar_listeners
from tunetally.discovery.similar_tracks import similar_tracks


@pytest.fixture(scope="module")
def broad_listeners_dir(tmp_path_factory) -> str:
    """Write a skewed dataset where 2 users play every track, 70 play many and 60 play a few."""
    rng = random.Random(8)
    tracks = [f"t{n}" for n in range(120)]
    track_sets = [tracks] * 2
    track_sets += [rng.sample(tracks[:80], rng.randrange(9, 40)) for _ in range(70)]
    track_sets += [rng.sample(tracks[40:100], rng.randrange(1, 8)) for _ in range(60)]
    listens = [
        (f"u{user}", track)
        for user, user_tracks in enumerate(track_sets)
        for track in user_tracks
    ]
    return write_dataset(
        tmp_path_factory.mktemp("broad"), listens=listens + listens[::5]
    )


@pytest.mark.parametrize(
    ("tile", "mask_bits"), [(8, 0), (8, 1), (8, 5), (8, 256), (100, 256)]
)
def test_similar_tracks_are_exact_across_tile_and_mask_sizes(
    spark, broad_listeners_dir, tile, mask_bits
):
    listens_df = Dataset(spark, broad_listeners_dir).listens()
    result_df = similar_tracks(listens_df, tile=tile, mask_bits=mask_bits)
    assert_matches_definition(result_df, broad_listeners_dir, "similar_tracks")


@pytest.mark.parametrize(
    ("threshold", "min_tracks"), [(Fraction(3, 10), 10), (Fraction(1, 2), 1)]
)
def test_similar_listeners_match_brute_force(
    spark, broad_listeners_dir, threshold, min_tracks
):
    listens_df = Dataset(spark, broad_listeners_dir).listens()
    tracks_by_user = defaultdict(set)
    for row in listens_df.collect():
        tracks_by_user[row.user_id].add(row.track_id)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(tracks_by_user.items()), 2)
        if min(len(x), len(y)) >= min_tracks
        and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert expected
    assert_same_rows(similar_listeners(listens_df, threshold, min_tracks), expected)


def test_prefix_filter_prunes_pairs_sharing_only_popular_tracks(spark):
    listens = [
        (f"u{n}", t)
        for n in range(500)
        for t in [*"abc", *(f"{n}-{i}" for i in range(7))]
    ]
    track_sets_df = listener_overlap._build_ordered_sets(
        make_dataframe(spark, schemas.LISTENS, listens), min_tracks=10
    )
    assert (
        listener_overlap._join_on_prefix(track_sets_df, Fraction(3, 10))
        .filter("smaller != larger")
        .isEmpty()
    )


def test_skewed_user_tile_pairs_are_generated_once_and_spread_across_partitions(spark):
    tracks_df = spark.range(400).selectExpr(
        "'u' user_id", "20 tiles", "id", "2 audience", "array(0L) mask"
    )
    tile_pairs_df = audience_overlap._build_tile_pairs(tracks_df)
    partition_sizes = [
        n for _, n in tile_pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20 * 21 / 2 and max(partition_sizes) < 50


def test_collaboration_groups_with_large_overlapping_artist_lists(spark, tmp_path):
    rng = random.Random(10)
    names = [f"a{n}" for n in range(200)]
    artist_lists = [
        names[:80],
        names[50:120],
        *(rng.sample(names, 3) for _ in range(30)),
    ]
    data_dir = write_dataset(
        tmp_path,
        songs=[("t", None, None, ";".join(artists)) for artists in artist_lists],
    )
    groups_df = queries.artist_collaboration_groups(spark, data_dir)
    assert_matches_definition(groups_df, data_dir, "artist_collaboration_groups")


@pytest.fixture
def one_hit_dir(spark, medium_dir, tmp_path) -> str:
    """Write the sample listens with a random third reassigned to one track, creating a hot key."""
    rng = random.Random(12)
    listens = Dataset(spark, medium_dir).listens().collect()
    rows = [
        (user, rng.choice([track, track, "hit"]), *rest)
        for user, track, *rest in listens
    ]
    return write_dataset(tmp_path, listens=rows)


def test_links_all_and_only_tracks_of_same_recording(spark):
    # Each list holds one recording's releases as (title, artists, duration). Names are fictional.
    recordings = [
        [
            ("Café at the Harbour", "Ann", 200_000),
            ("Cafe\u0301 at the Harbour ", "ANN", 201_000),
            ("CAFE AT THE HARBOUR (2011 Remaster)", "Ann;Bo", None),
            ("Café at the Harbour - Radio Edit", " Bo ; Ann", 150_000),
            ("Café at the Harbor", "Ann", 200_000),
            ("Café at the Habrour (feat. Cy)", "Ann", 200_000),
        ],
        [
            ("Café at the Harbour (Live)", "Ann", 260_000),
            ("Café at the Harbour - Live", "Ann", 1),
        ],
        [("Café at the Harbour", "A Cover Band", 200_000)],
        [("Rock & Roll's Here", "Dee", 1), ("rock and rolls here!", "Dee", 2)],
        [("Dancing in the Light", "Hal", 180_000)],
        [("Dancing in the Night", "Hal", 420_000)],
        [("Dancing in the Lights", "Hal", 240_000)],
        [("Walking Home Alone", "Hal", 200_000)],
        [("Talking Home Alone", "Hal", 200_000)],
        [("Long Symphony Part I", "Eve", 1)],
        [("Long Symphony Part II", "Eve", 1)],
        [("Long Symphony 1", "Eve", 1)],
        [("Long Symphony 2", "Eve", 1)],
        [("Intro", "Ann", 30_000), ("intro", "Ann", 30_100)],
        [("Intro", "Ann", 45_000)],
        [("Nameless Tune", None, 99_000), ("Nameless Tune", "Unknown", 99_000)],
        [("Nameless Tune", None, 120_000)],
        [("はな", "Fay", 1)],
        [("ばな", "Fay", 1)],
        [("???", "Fay", 1), ("???", "Fay", 2)],
        [("!!!", "Fay", 1)],
        [(None, "Ann", 5_000)],
        [(None, "Ann", 5_000)],
        [("long words " * 100 + "ending one", "Gus", 1)],
        [("long words " * 100 + "another ending", "Gus", 1)],
    ]
    songs = [(None, "No id", None, "Ann")]
    expected = []
    for group_id, releases in enumerate(recordings):
        for n, (title, artists, duration_ms) in enumerate(releases):
            songs += [
                (f"{group_id}-{n}", title, genre, artists, None, duration_ms)
                for genre in ("a", "b")
            ]
            expected.append((f"{group_id}-{n}", title, f"{group_id}-0", len(releases)))
    assert_same_rows(
        link_recordings(make_dataframe(spark, schemas.SONGS, songs)), expected
    )


def test_top_recordings_merge_rereleases_and_split_same_title_by_artist(
    spark, tmp_path
):
    songs = [
        ("a", "Home", "pop", "Ann"),
        ("b", "Home (Edit)", "pop", "Ann"),
        ("c", "Home", "pop", "Bo"),
    ]
    data_dir = write_dataset(
        tmp_path, songs=songs, listens=[("1", t, at()) for t in "aabbcccx"]
    )
    day = at().date()
    assert_same_rows(
        queries.top_recordings_per_genre(spark, data_dir),
        [
            (day, "pop", 1, "a", "Home", 4),
            (day, "pop", 2, "c", "Home", 3),
            (day, None, 1, "x", None, 1),
        ],
    )


def test_every_sample_track_has_one_recording(spark, medium_dir):
    rows = queries.link_duplicate_tracks(spark, medium_dir).collect()
    track_ids = {row[0] for row in run_sql_definition(medium_dir, "clean_songs")} - {
        None
    }
    assert sorted(row.track_id for row in rows) == sorted(track_ids)
    recording_sizes = Counter(row.recording_id for row in rows)
    assert all(row.recording_size == recording_sizes[row.recording_id] for row in rows)
    assert 0.9 * len(rows) < len(recording_sizes) < len(rows)
