"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from itertools import cycle
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook import storage

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writer options for hash digests and JSON, which are about twice as large with the default codec.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

_application_folders: dict[tuple[str, str], str] = {}
_temp_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)
_saved_settings: dict[SparkSession, list[str]] = defaultdict(list)
_settings_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> str:
    if folder := _temp_folder.get():
        return folder
    root = get_shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = storage.create_application_folder(spark, root)
    return _application_folders[key]


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage.

    The path is valid until the application or an enclosing :func:`short_lived_scratch` block ends.
    """
    return _make_unique_path(_get_scratch_folder(spark), label)


def _make_unique_path(folder: str, label: str) -> str:
    return f"{folder}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths created in this context on exit, so streams do not accumulate them."""
    with storage.temporary_folder(spark, _get_scratch_folder(spark)) as folder:
        token = _temp_folder.set(folder)
        try:
            yield
        finally:
            _temp_folder.reset(token)


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or make_scratch_path(spark, "output")


def materialize(
    df: DataFrame,
    label: str,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss and truncates lineage. Downstream steps also get
    accurate size statistics, column pruning and evenly sized input splits. ``options`` are passed
    to the Parquet writer.
    """
    return _store(df, make_scratch_path(df.sparkSession, label), partition_by, options)


def _store(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    df.write.options(**(options or {})).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def make_alternating_materializer(
    spark: SparkSession, label: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function like :func:`materialize` that alternately overwrites two scratch paths.

    Only the last two results are retained, so each result may depend only on the previous one.
    """
    paths = cycle([make_scratch_path(spark, label), make_scratch_path(spark, label)])

    def materialize_next(df: DataFrame) -> DataFrame:
        df.write.parquet(path := next(paths), mode="overwrite")
        return spark.read.schema(df.schema).parquet(path)

    return materialize_next


@contextmanager
def working_space(
    spark: SparkSession, label: str
) -> Iterator[Callable[..., DataFrame]]:
    """Manage temporary storage for a multi-step job.

    Yields a function for materializing results that must outlive the context. Anything else
    materialized in the context is deleted on exit. Each step's shuffle files are removed as soon
    as its output is written, rather than at Spark's next garbage collection.
    """
    folder = _get_scratch_folder(spark)

    def materialize_result(
        df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        return _store(df, _make_unique_path(folder, label), options=options)

    with _enable_shuffle_cleanup(spark), short_lived_scratch(spark):
        yield materialize_result


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Concurrent jobs may finish in any order, so the last to exit restores the original setting.
    """
    with _settings_lock:
        _saved_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _saved_settings[spark].pop())


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle."""
    with_thread_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, with_thread_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
