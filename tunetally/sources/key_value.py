"""Write items to an external key-value store in parallel from the executors.

Each row has a `table_name`, an `item_key` and an `item` map of string attributes. A put is an
idempotent upsert that replaces the whole item, so duplicate writes from retries or executor loss
are safe.
"""

import hashlib
import json
import random
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import MapType

from tunetally.schemas import STRING, schema
from tunetally.sizing import get_task_count
from tunetally.sources.objects import open_filesystem

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Item = dict[str, str | None]


class KeyValueStore(Protocol):
    """A connection to a key-value store. Each task opens its own."""

    def put(self, table: str, items: dict[str, Item]) -> list[str]:
        """Upsert items by key and return the unprocessed keys.

        `ConnectionError` and `TimeoutError` are treated as retryable.
        """

    def get(self, table: str, key: str) -> Item | None:
        """Return the item stored under `key`, or None if it does not exist."""


@dataclass(frozen=True)
class WriteLimits:
    """Throughput and retry limits. The rate limit is per job and is divided among the writers."""

    items_per_second: float = 10_000
    items_per_request: int = 25
    writers: int | None = None
    attempts: int = 8
    first_backoff_seconds: float = 0.05


def put_items(
    items: DataFrame,
    connect: Callable[[], KeyValueStore],
    limits: WriteLimits = WriteLimits(),
) -> DataFrame:
    """Return the write `attempts` per item. Writes are lazy and run when the result is evaluated."""
    num_writers = limits.writers or get_task_count(items.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _RateLimitedWriter(
            connect(), limits, limits.items_per_second / num_writers
        )
        for batch in batches:
            attempts: list[int] = []
            for table, rows in groupby(batch.to_pylist(), itemgetter("table_name")):
                for chunk in batched(rows, limits.items_per_request):
                    attempts_by_key = writer.put(
                        table, {r["item_key"]: dict(r["item"]) for r in chunk}
                    )
                    attempts += [attempts_by_key[row["item_key"]] for row in chunk]
            yield batch.drop_columns("item").append_column(
                "attempts", pa.array(attempts, "int32")
            )

    return (
        items.select("table_name", "item_key", "item")
        .repartition(num_writers, "item_key")
        .sortWithinPartitions("table_name")
        .mapInArrow(write_partition, "table_name STRING, item_key STRING, attempts INT")
    )


def get_items(keys: DataFrame, connect: Callable[[], KeyValueStore]) -> DataFrame:
    """Look up each `table_name` and `item_key` and add the stored `item`, or null if missing."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = connect()
        for batch in batches:
            items = [
                store.get(row["table_name"], row["item_key"])
                for row in batch.to_pylist()
            ]
            yield batch.append_column(
                "item", pa.array(items, pa.map_(pa.string(), pa.string()))
            )

    return keys.mapInArrow(
        read_partition, schema(keys.schema, item=MapType(STRING, STRING))
    )


class _RateLimitedWriter:
    """Enforces a per-task rate limit and retries unprocessed items with exponential backoff."""

    def __init__(
        self, store: KeyValueStore, limits: WriteLimits, items_per_second: float
    ):
        self.store = store
        self.limits = limits
        self.items_per_second = items_per_second
        self.last_request = time.monotonic()

    def put(self, table: str, items: dict[str, Item]) -> dict[str, int]:
        """Write all `items` and return the number of attempts per key."""
        attempts_by_key: dict[str, int] = {}
        last_error = None
        for attempt in range(self.limits.attempts):
            backoff = (
                self.limits.first_backoff_seconds
                * (2**attempt - 1)
                * random.uniform(0.5, 1)
            )
            self._wait(max(backoff, len(items) / self.items_per_second))
            attempts_by_key |= dict.fromkeys(items, attempt + 1)
            try:
                items = {key: items[key] for key in self.store.put(table, items)}
            except (ConnectionError, TimeoutError) as error:
                last_error = error
            if not items:
                return attempts_by_key
        raise OSError(
            f"The store keeps refusing {len(items)} items for {table}"
        ) from last_error

    def _wait(self, min_interval_seconds: float) -> None:
        time.sleep(
            max(0.0, self.last_request + min_interval_seconds - time.monotonic())
        )
        self.last_request = time.monotonic()


class ObjectStore:
    """Stores each item in a bucket or shared directory as a JSON file named by its key's hash."""

    def __init__(self, uri: str):
        self.filesystem, self.root = open_filesystem(uri)

    def put(self, table: str, items: dict[str, Item]) -> list[str]:
        self.filesystem.create_dir(f"{self.root}/{table}")
        for key, item in items.items():
            with self.filesystem.open_output_stream(self._path(table, key)) as file:
                file.write(json.dumps(item).encode())
        return []

    def get(self, table: str, key: str) -> Item | None:
        try:
            with self.filesystem.open_input_stream(self._path(table, key)) as file:
                return json.loads(file.read())
        except FileNotFoundError:
            return None

    def _path(self, table: str, key: str) -> str:
        return f"{self.root}/{table}/{hashlib.sha256(key.encode()).hexdigest()}.json"
