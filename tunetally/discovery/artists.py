"""Connected components of the artist collaboration graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally.functions.aggregates import set_fingerprint
from tunetally.functions.text import split_artist_names
from tunetally.operators.components import with_connected_components
from tunetally.operators.joins import lookup_join
from tunetally.scratch import materialize


def collaboration_groups(songs: DataFrame) -> DataFrame:
    """Return each artist's group, labelled by its first artist, and direct collaborator count.

    Each line-up's members are linked to a single member, which avoids an edge for every pair.
    """
    names = F.col("names")
    lineups = songs.select(
        F.sort_array(split_artist_names(F.col("artists"))).alias("names")
    ).distinct()
    lineup_details = lineups.select(
        names,
        F.md5(F.array_join(names, ";")).alias("lineup"),
        F.size(names).alias("size"),
        F.array_min(names).alias("first"),
    )
    members = materialize(
        lineup_details.withColumn("artist", F.explode(names)).drop("names"), "members"
    )
    edges = members.select("artist", "first")
    artists = _partner_counts(members)
    groups = with_connected_components(
        artists, "artist", edges, "group_artist", "group_size"
    )
    return groups.select("artist", "group_artist", "group_size", "partner_count")


def _partner_counts(members: DataFrame) -> DataFrame:
    """Count each artist's collaborators: those in their largest line-up plus any from the others.

    The largest line-up is counted by its size and never expanded into pairs. Artists with identical
    line-ups, such as the members of an orchestra, share a `circle` key and are processed once.
    """
    artists = members.groupBy("artist").agg(
        set_fingerprint("lineup").alias("circle"),
        F.max(F.struct("size", "lineup")).alias("largest"),
    )
    artists = materialize(artists, "artists")
    representatives = artists.groupBy(
        "circle", F.col("largest.lineup").alias("largest")
    ).agg(F.min("artist").alias("artist"))
    memberships = members.select("lineup", "artist")
    other_lineups = lookup_join(memberships, representatives, "artist", "inner").filter(
        "lineup != largest"
    )
    extra_partner_counts = (
        lookup_join(
            memberships.toDF("lineup", "partner"), other_lineups, "lineup", "inner"
        )
        .select("circle", "largest", "partner")
        .distinct()
        .join(
            memberships.toDF("largest", "partner"), ["largest", "partner"], "left_anti"
        )
        .groupBy("circle")
        .count()
    )
    partner_count = F.col("largest.size") - 1 + F.coalesce("count", F.lit(0))
    return artists.join(extra_partner_counts, "circle", "left").select(
        "artist", partner_count.alias("partner_count")
    )
