"""Entity resolution for catalogue tracks that represent the same recording.

Two tracks match if they share an artist and a title, ignoring case, accents, punctuation and
release annotations such as "(Remastered)" or "- Radio Edit". Live versions, remixes and reprises
are distinct recordings, so those annotations remain in the title. Fuzzy matching tolerates one typo
if the durations are within a few seconds. Tracks with a generic title or no known artist match only
on equal duration. Matches are transitive.

Match keys avoid pairwise comparison: each track derives keys from its own catalogue rows, and all
tracks that share a key are linked to the smallest `track_id` among them.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.functions.text import split_artist_names
from tunetally.operators.components import with_connected_components
from tunetally.operators.joins import lookup_join
from tunetally.operators.kpis import CHART_LENGTH, DAY_GENRE, sum_plays
from tunetally.operators.ranking import top_k
from tunetally.schemas import STRING
from tunetally.scratch import materialize

# Title annotations that indicate another release or edit of the same recording.
RELEASE_NOTES = (
    r"(?:\d{4} )?(?:digital(?:ly)? )?remaster(?:ed)?(?: \d{4})?(?: version)?",
    r"(?:radio |single |short )?edit",
    r'(?:album|single|radio|original|extended|7"|12") (?:version|mix)',
    r"(?:mono|stereo|explicit|clean|deluxe)(?: version| edition)?",
    r"bonus track",
    r"(?:feat|ft|featuring)\b[^()\[\]]*",
)
# Normalized titles and artist names that are too generic to identify a recording.
GENERIC_TITLES = (
    "interlude",
    "intro",
    "n a",
    "na",
    "none",
    "null",
    "outro",
    "skit",
    "untitled",
)
GENERIC_ARTISTS = ("", "unknown", "various artists")
# Minimum title length for fuzzy matching. The typo must be in a word of at least five letters,
# and not in its first letter, where a change usually produces a different word.
MIN_FUZZY_TITLE = 12
# Fuzzy matches always succeed within this duration tolerance, and never at twice the tolerance.
CLOSE_SECONDS = 3

_NOTE = "(?:" + "|".join(RELEASE_NOTES) + ")"
_NOTE_IN_TITLE = rf"[(\[]{_NOTE}[)\]]|\s-\s{_NOTE}\s*\z"


def link_recordings(songs: DataFrame) -> DataFrame:
    """Return each track with its cluster's `recording_id` (the smallest `track_id`) and size."""
    valid_songs = songs.filter(F.col("track_id").isNotNull())
    match_keys = materialize(_build_match_keys(valid_songs), "match-keys")
    id_bounds = match_keys.groupBy("key").agg(
        F.min("track_id").alias("first"), F.max("track_id").alias("last")
    )
    edges = lookup_join(
        match_keys, id_bounds.filter("first != last"), "key", "inner"
    ).select("track_id", "first")
    tracks = valid_songs.groupBy("track_id").agg(
        F.min("track_name").alias("track_name")
    )
    return with_connected_components(
        tracks, "track_id", edges, "recording_id", "recording_size"
    )


def top_recordings_per_genre(
    track_plays: DataFrame, recordings: DataFrame, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the top `k` recordings per day and genre, summing plays across re-releases.

    Distinct recordings with the same title stay separate, as do tracks missing from the catalogue.
    """
    recordings = materialize(recordings, "recordings")
    linked = track_plays.join(
        recordings.select("track_id", "recording_id"), "track_id", "left"
    )
    linked = linked.withColumn("recording_id", F.coalesce("recording_id", "track_id"))
    plays = sum_plays(linked, "recording_id")
    chart = top_k(
        plays, DAY_GENRE, [F.desc("play_count"), F.asc_nulls_last("recording_id")], k
    )
    titles = recordings.select(F.col("track_id").alias("recording_id"), "track_name")
    return chart.join(titles, "recording_id", "left").select(
        *DAY_GENRE, "rank", "recording_id", "track_name", "play_count"
    )


def _build_match_keys(songs: DataFrame) -> DataFrame:
    title, artist = F.col("title"), F.col("artist")
    folded_songs = songs.select(
        "track_id",
        F.round(F.col("duration_ms") / 1000).alias("seconds"),
        _fold_case_and_accents(F.col("track_name")).alias("title"),
        _fold_case_and_accents(F.col("artists")).alias("artists"),
    )
    # Keep the title as is if it consists only of symbols or a release annotation.
    normalized_title = F.nullif(
        _normalize_words(F.regexp_replace(title, _NOTE_IN_TITLE, " ")), F.lit("")
    )
    artist_names = F.transform(split_artist_names(F.col("artists")), _normalize_words)
    track_artists = (
        folded_songs.withColumn("title", F.coalesce(normalized_title, F.trim(title)))
        .withColumn(
            "artist",
            F.explode_outer(F.array_except(artist_names, F.lit([*GENERIC_ARTISTS]))),
        )
        .select("track_id", "seconds", "title", "artist")
        .filter(title != "")
        .distinct()
    )
    is_identifiable = artist.isNotNull() & ~title.isin(*GENERIC_TITLES)
    fuzzy_hashes = F.when(
        is_identifiable & (F.length(title) >= MIN_FUZZY_TITLE), _deletion_hashes(title)
    )
    # Bucket durations twice, offset by half a bucket, so close durations share at least one bucket.
    duration_buckets = [
        F.floor((F.col("seconds") + offset) / (2 * CLOSE_SECONDS))
        for offset in (0, CLOSE_SECONDS)
    ]
    fuzzy_keys = F.flatten(
        F.transform(
            F.when(
                F.col("seconds") > 0, F.array_append(fuzzy_hashes, F.xxhash64(title))
            ),
            lambda text: F.array(
                *(
                    F.xxhash64(text, F.lit(i), bucket)
                    for i, bucket in enumerate(duration_buckets)
                )
            ),
        )
    )
    title_keys = F.array_append(F.coalesce(fuzzy_keys, F.array()), F.xxhash64(title))
    duration_keys = F.array(F.xxhash64(title, "seconds"))
    variants = F.when(is_identifiable, title_keys).when(
        F.col("seconds") > 0, duration_keys
    )
    track_variants = track_artists.withColumn("variant", F.explode(variants))
    return track_variants.select(
        "track_id", F.concat_ws(":", "variant", artist).alias("key")
    )


def _deletion_hashes(title: Column) -> Column:
    """Hash the title's single-letter deletion variants. Near-identical spellings share a hash."""

    def is_inside_long_word(position: Column) -> Column:
        context = F.concat(F.lit(" " * 4), title).substr(position, F.lit(9))
        return context.rlike(r"\p{L}{5}") & context.rlike(r"\A...\p{L}")

    positions = F.filter(F.sequence(F.lit(1), F.length(title)), is_inside_long_word)
    return F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(title, F.lit(""), pos, 1))
    )


def _fold_case_and_accents(text: Column) -> Column:
    """Normalize text to NFKD, lowercase it and strip accents from Latin letters."""

    @F.arrow_udf(STRING)
    def normalize_nfkd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFKD")

    return F.regexp_replace(
        F.lower(normalize_nfkd(text)), r"(?<=\p{IsLatin})\p{M}+", ""
    )


def _normalize_words(text: Column) -> Column:
    cleaned = F.translate(F.replace(text, F.lit("&"), F.lit(" and ")), "'’", "")
    return F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{M}\p{N}]+", " "))
