"""Test the shuffle and write cost of joining a batch of listens to large song and user tables."""

from pyspark.sql import functions as F

from tests.building import at, make_dataframe, write_dataset, write_files
from tests.comparing import assert_same_rows
from tests.test_batch_cost import count_shuffled_and_written_rows
from tunetally import Dataset, schemas
from tunetally.operators.enrichment import with_songs
from tunetally.operators.joins import find_hot_keys
from tunetally.scratch import cached
from tunetally.session import temporary_setting
from tunetally.streaming.landing import LandingIngest


def test_landing_ingest_shuffles_batch_and_songs_once_each(spark, tmp_path):
    """Expect seven shuffled or written rows per listen.

    These are two hashes, a sampled ID, the user, the song and the listen itself twice.
    """
    songs = [(f"t{n}", f"{n:0100}") for n in range(60_000)]
    users = [(f"u{n}", f"U{n}") for n in range(60_000)]
    dataset = Dataset(spark, write_dataset(tmp_path, songs=songs, users=users))
    records = "".join(f"u{n},t{n},2024-06-03,{n:0100}\n" for n in range(2000))
    files = {"a.csv": f"user_id,track_id,listen_time,playlist\n{records}"}
    job_dirs = (
        str(tmp_path / "job"),
        write_files(tmp_path / "in", files),
        str(tmp_path / "archive"),
    )
    job = LandingIngest(dataset.songs(), dataset.users(), *job_dirs)
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", 100_000):
        assert (
            count_shuffled_and_written_rows(spark, job.folder, job.take_landed)
            < 7.5 * 2000
        )
    expected = [(f"{n:0100}", f"U{n}") for n in range(2000)]
    assert_same_rows(job.read().select("track_name", "user_name"), expected)


def test_song_cleaning_reuses_join_shuffle(spark, tmp_path, no_broadcasts):
    songs = [(f"t{n}", "T", "rock") for n in range(3000)] + [
        ("t1", "T", "rock"),
        (None, "N"),
    ]
    songs += [
        ("hit", "H", genre, None, None, None, n) for n in range(500) for genre in "ab"
    ]
    songs_df = Dataset(spark, write_dataset(tmp_path, songs=songs)).songs()
    tracks = ["hit"] * 1200 + ["t1", "unlisted", None]
    listens_df = make_dataframe(
        spark, schemas.EVENT, [("u", track, at()) for track in tracks]
    )
    rows = []
    joined_df = with_songs(listens_df, songs_df).select("track_id", "track_genre")
    assert (
        count_shuffled_and_written_rows(
            spark, str(tmp_path), lambda: rows.extend(joined_df.collect())
        )
        < 4500
    )
    expected = [("hit", "a"), ("hit", "b")] * 1200
    assert_same_rows(
        rows, expected + [("t1", "rock"), ("unlisted", None), (None, None)]
    )


def test_hot_key_detection_uses_bounded_sample_of_cached_batch(spark):
    key_col = F.when(F.col("id") % 200 > 0, F.col("id")).otherwise(-1).alias("key")
    hot_keys = []
    with cached(spark.range(1_000_000).select(key_col)) as batch_df:
        batch_df.count()
        assert (
            count_shuffled_and_written_rows(
                spark,
                "hot keys",
                lambda: hot_keys.extend(find_hot_keys(batch_df, "key")),
            )
            < 150_000
        )
    assert hot_keys == [-1]
