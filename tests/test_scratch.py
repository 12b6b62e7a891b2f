"""Tests for intermediate table cleanup and the size estimates used in query planning."""

import os
from urllib.parse import urlparse

import pytest

from tunetally.scratch import materialize, working_scope
from tunetally.sizing import estimate_bytes, stored_bytes


def is_stored(df) -> bool:
    return all(os.path.exists(urlparse(uri).path) for uri in df.inputFiles())


def test_scope_cleans_up_only_its_own_tables(spark):
    before = materialize(spark.range(1))
    with working_scope(spark):
        outer = materialize(spark.range(1))
        with pytest.raises(RuntimeError), working_scope(spark):
            inner = materialize(spark.range(1))
            raise RuntimeError("made-up failure")
        assert is_stored(outer) and not is_stored(inner)
    after = materialize(spark.range(1))
    assert is_stored(before) and is_stored(after) and not is_stored(outer)


def test_stored_bytes_sums_only_materialized_join_inputs(spark):
    left = materialize(spark.range(100))
    right = materialize(spark.range(1000))
    joined = left.join(right, "id").join(spark.range(10**12), "id")
    assert stored_bytes(joined) == estimate_bytes(left) + estimate_bytes(right)
