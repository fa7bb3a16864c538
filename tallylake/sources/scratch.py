"""Working space under the cluster's shared ``spark.checkpoint.dir``.

A result that is needed more than once is written there as Parquet. Unlike a cache, it outlives
lost executors; it also ends the lineage and tells the optimizer its real size.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources import files

_SCOPE: ContextVar[ExitStack | None] = ContextVar("working tables", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root. A checkpoint directory is required except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_root()


@cache
def _create_local_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="tallylake-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{get_shared_root(spark)}/tallylake-{label}-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared scratch storage that is deleted when Spark exits."""
    folder = new_scratch_path(spark, label)
    fs, hadoop_path = files.resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame, options: Mapping[str, int] | None = None) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads from it.

    The table is deleted when Spark exits, or when an enclosing `released_afterwards` block ends.
    `options` are passed to the Parquet writer.
    """
    chain = MaterializationChain()
    if (scope := _SCOPE.get()) is not None:
        scope.callback(chain.release)
    return chain.advance(rows, options)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block. Use for repeated steps."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


class MaterializationChain:
    """A sequence of scratch tables, each derived from and replacing the previous one."""

    def __init__(self) -> None:
        self._latest = None

    def advance(
        self, rows: DataFrame, options: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Write the next table and delete the previous one. The last is kept until Spark exits."""
        folder = new_scratch_path(rows.sparkSession, "rows")
        materialized_df = _write_and_read(rows, folder, **(options or {}))
        self.release()
        fs, hadoop_path = self._latest = files.resolve(rows.sparkSession, folder)
        fs.deleteOnExit(hadoop_path)
        return materialized_df

    def release(self) -> None:
        if self._latest:
            (fs, hadoop_path), self._latest = self._latest, None
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the block exits."""
    spark = rows.sparkSession
    with files.temporary_folder(spark, get_shared_root(spark)) as folder:
        yield _write_and_read(rows, folder)


def _write_and_read(rows: DataFrame, folder: str, **options: int) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal(folder))
