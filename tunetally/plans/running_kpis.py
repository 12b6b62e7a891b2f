"""Exact daily KPIs, updated incrementally at a cost proportional to the batch size.

Unique listeners and ranks are not additive, so a state log partitioned by day holds four row kinds:

* `listener`: a user, stored on first appearance in a day and genre;
* `title`: the plays that a batch adds to a title;
* `total`: the plays, new listeners and listening time that a batch adds to a day and genre;
* `leader`: the top titles among those a batch updated, with their cumulative plays. Play counts
  never decrease, so the chart is always a subset of these.

A batch is merged only with stored listeners and titles that match its keys; new days need no lookup.
The results read only the last two kinds, which amount to a few rows per genre.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.operators.joins import prefilter_by_batch_keys
from tunetally.operators.kpis import (
    DAY_GENRE,
    pre_aggregate,
    get_top_titles,
    with_avg_listen_time,
)
from tunetally.plans.results import GENRE_STATS, TOP_SONGS, Result
from tunetally.schemas import DATE, LONG, STRING, schema
from tunetally.scratch import cached
from tunetally.sources.partitioned import BatchLog, PartitionValue, count_partition_rows
from tunetally.sources.tables import conform_to_schema

_STATE_SCHEMA = schema(
    day=DATE,
    track_genre=STRING,
    kind=STRING,
    name=STRING,
    plays=LONG,
    listeners=LONG,
    duration_ms=LONG,
)
_STATE_KEY = [*DAY_GENRE, "kind", "name"]


class RunningKpis:
    """Incremental KPI state stored at `path`. If `charts` is false, only genre statistics are kept."""

    def __init__(self, spark: SparkSession, path: str, charts: bool = True):
        self._log = BatchLog(
            spark, path, _STATE_SCHEMA, order=["kind", "name"], merge=_sum_state_entries
        )
        self._charts = charts

    def add(self, enriched: DataFrame, batch_id: int) -> list[PartitionValue]:
        """Add a batch to the state and return the affected days. Only the latest batch may be replayed."""
        is_listener = F.col("by_listener")
        partials = (
            pre_aggregate(enriched)
            .filter(is_listener | F.lit(self._charts))
            .select(
                *DAY_GENRE,
                F.when(is_listener, "listener").otherwise("title").alias("kind"),
                F.coalesce("user_id", "track_name").alias("name"),
                "plays",
                "duration_ms",
            )
        )
        with cached(partials):
            day_counts = count_partition_rows(partials)
            self._log.compact(day_counts, batch_id)
            stored_days = day_counts.keys() & self._log.partitions()
            is_stored_day = F.coalesce(F.col("day").cast(STRING), F.lit("")).isin(
                [d or "" for d in stored_days]
            )
            updates = partials.filter(is_stored_day)
            new_day_rows = partials.filter(~is_stored_day)
            state = self._log.read(stored_days).filter(F.col("batch") < batch_id)
            state = prefilter_by_batch_keys(
                state, updates, _STATE_KEY, sum(day_counts[day] for day in stored_days)
            )
            with cached(_with_previous_plays(updates, state)) as merged:
                self._log.append(
                    _build_state_entries(
                        merged.unionByName(new_day_rows, allowMissingColumns=True)
                    ),
                    batch_id,
                )
        return list(day_counts)

    def forget(self, days: Sequence[PartitionValue]) -> None:
        """Delete the state for the given days so that they can be recomputed."""
        self._log.rewrite(days, lambda entries: entries.limit(0))

    def rows(self, result: Result, days: Iterable[PartitionValue]) -> DataFrame:
        """Return the top songs or genre statistics for the given days, as selected by `result`."""
        entries = self._log.read(days)
        if result is TOP_SONGS:
            leaders = _sum_state_entries(entries.filter("kind = 'leader'")).select(
                *DAY_GENRE, "name", "plays"
            )
            return get_top_titles(leaders.toDF(*DAY_GENRE, "track_name", "play_count"))
        totals = _sum_state_entries(entries.filter("kind = 'total'")).drop(
            "kind", "name"
        )
        return with_avg_listen_time(totals.toDF(*GENRE_STATS.schema.names[:-1]))


def _with_previous_plays(partials: DataFrame, state: DataFrame) -> DataFrame:
    """Add `earlier_plays`, which is null for a listener or title that is new to its group."""
    previous_plays = state.select(*_STATE_KEY, F.col("plays").alias("earlier_plays"))
    grouped = partials.unionByName(previous_plays, allowMissingColumns=True).groupBy(
        *_STATE_KEY
    )
    sums = [
        F.sum(name).alias(name) for name in ("plays", "duration_ms", "earlier_plays")
    ]
    return grouped.agg(*sums).filter(F.col("plays").isNotNull())


def _build_state_entries(partials: DataFrame) -> DataFrame:
    is_new = F.col("earlier_plays").isNull()
    listeners = partials.filter("kind = 'listener'")
    titles = partials.filter("kind = 'title'")
    totals = listeners.groupBy(*DAY_GENRE).agg(
        F.lit("total").alias("kind"),
        F.sum("plays").alias("plays"),
        F.count(F.when(is_new, F.col("name"))).alias("listeners"),
        F.sum("duration_ms").alias("duration_ms"),
    )
    cumulative_plays = titles.select(
        *DAY_GENRE, "name", F.col("plays") + F.zeroifnull("earlier_plays")
    )
    leaders = get_top_titles(
        cumulative_plays.toDF(*DAY_GENRE, "track_name", "play_count")
    ).withColumns(
        {
            "kind": F.lit("leader"),
            "name": F.col("track_name"),
            "plays": F.col("play_count"),
        }
    )
    details = partials.filter(is_new | (F.col("kind") == "title")).drop("duration_ms")
    detail_rows, total_rows, leader_rows = (
        conform_to_schema(df, _STATE_SCHEMA) for df in (details, totals, leaders)
    )
    return detail_rows.union(total_rows).union(leader_rows)


def _sum_state_entries(entries: DataFrame) -> DataFrame:
    plays = F.when(F.col("kind") == "leader", F.max("plays")).otherwise(F.sum("plays"))
    return entries.groupBy(*_STATE_KEY).agg(
        plays.alias("plays"),
        *(F.sum(name).alias(name) for name in ("listeners", "duration_ms")),
    )
