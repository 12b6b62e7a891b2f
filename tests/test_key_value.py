"""Tests for key-value store exports, using fake stores to simulate failures."""

import json
import sys
import time
from functools import partial

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tunetally.sources.key_value import ObjectStore, WriteLimits, get_items, put_items

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyStore(ObjectStore):
    """Fails every third request; otherwise writes half of the items, adding a timestamp."""

    requests = 0

    def put(self, table, items):
        assert len(items) <= 4
        self.requests += 1
        if self.requests % 3 == 0:
            raise ConnectionError
        accepted = {
            key: items[key] | {"at": repr(time.time())} for key in list(items)[::2]
        }
        return super().put(table, accepted) + list(items)[1::2]


class FullStore:
    def put(self, table, items):
        return list(items)


def make_items(spark, count: int):
    key = F.col("id").cast("string")
    table = F.when(F.col("id") < 10, "small").otherwise("large")
    item = F.create_map(F.lit("n"), key, F.lit("nothing"), F.lit(None))
    return (
        spark.range(count)
        .select(table, key, item)
        .toDF("table_name", "item_key", "item")
    )


def test_unprocessed_items_are_retried_within_rate_limit(spark, tmp_path):
    store_factory = partial(FlakyStore, tmp_path.as_uri())
    limits = WriteLimits(
        items_per_second=100, items_per_request=4, first_backoff_seconds=0.001
    )
    items = make_items(spark, 100)
    write_results = put_items(items, store_factory, limits).collect()
    assert (
        len(write_results) == 100
        and max(result.attempts for result in write_results) > 2
    )

    stored = get_items(items.drop("item"), store_factory).collect()
    assert all(
        row.item["n"] == row.item_key and row.item["nothing"] is None for row in stored
    )
    write_times = sorted(float(row.item["at"]) for row in stored)
    assert write_times[-1] - write_times[0] > 1


def test_job_fails_when_retries_are_exhausted(spark):
    limits = WriteLimits(attempts=2, first_backoff_seconds=0)
    with pytest.raises(PythonException, match="keeps refusing"):
        put_items(make_items(spark, 3), FullStore, limits).collect()
