"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there so they survive executor loss. All scratch paths are
under one uniquely named directory that this process creates and deletes on exit.
"""

import atexit
import contextlib
import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tunetally.sources import paths

log = logging.getLogger(__name__)

_process_folders: dict[str, str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunetally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, valid until the process or `working_scope` exits."""
    root = get_shared_root(spark)
    with _lock:
        if root not in _process_folders:
            _process_folders[root] = _create_process_folder(spark, root)
    return f"{_scope.get() or _process_folders[root]}/{label}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def working_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the `with` block.

    Results derived from them must be written elsewhere before the block exits.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem, scope_path = paths.resolve(spark, scope_dir)
        filesystem.delete(scope_path, True)


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and providing size stats."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is kept, so lost blocks are recomputed.

    Streaming queries use this instead of `materialize`, whose tables would accumulate as they run.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_process_folder(spark: SparkSession, root: str) -> str:
    filesystem, process_dir = paths.resolve(
        spark, f"{root}/tunetally-{uuid.uuid4().hex}"
    )
    if filesystem.exists(process_dir) or not filesystem.mkdirs(process_dir):
        raise OSError(f"Cannot create a working folder in {root}")

    def delete_process_dir() -> None:
        with contextlib.suppress(Py4JError, ConnectionError):
            filesystem.delete(process_dir, True)

    atexit.register(delete_process_dir)
    log.info("Working folder: %s", process_dir)
    return process_dir.toString()
