"""Shared storage utilities: file operations and intermediate tables that survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and the path within it."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "file":
        return fs.LocalFileSystem(), unquote(parsed_uri.path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def is_arrow_accessible(spark: SparkSession, folder: str) -> bool:
    """Check if Arrow can access an existing directory; it supports fewer filesystems than Spark."""
    try:
        filesystem, path = resolve_arrow_path(qualified(spark, folder))
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def make_dir(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, source)
    if not filesystem.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to ``path`` if the block succeeds.

    This ensures that ``path`` is complete if it exists, even if an earlier job was interrupted.
    """
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    parent, separator, name = path.rstrip("/").rpartition("/")
    staging_dir = f"{parent}{separator}_{name}-{uuid.uuid4().hex}"
    yield staging_dir
    rename(spark, staging_dir, path)


class TempDirectory:
    """A uniquely named directory that only its creator can remove, through this object."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="factorloom-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A temporary directory of intermediate tables, removed on ``close`` or application exit.

    Writing a table truncates its lineage and gives Spark accurate size statistics. ``checkpoint()``
    would inherit the size estimate of the upstream joins, which compounds across iterations.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_temp_path(spark, "scratch")
        self._tables: dict[DataFrame, str] = {}
        self._holds_results = False
        self._system, self._location = _resolve_hadoop_path(spark, self._folder)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error) -> None:
        self.close()

    def save(
        self, rows: DataFrame, replacing: DataFrame | None = None, by: str | None = None
    ) -> DataFrame:
        """Materialize ``rows`` as Parquet, partitioned by ``by`` if given, and return a scan of it.

        Afterwards, delete ``replacing`` if it was saved here; any other DataFrame is unaffected.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.option("parquet.enable.dictionary", False).parquet(
            path, partitionBy=by
        )
        table = self._spark.read.schema(rows.schema).parquet(path)
        self._tables[table] = path
        self.discard(replacing)
        return table

    def discard(self, table: DataFrame | None) -> None:
        """Delete a table if it was saved in this scratch space."""
        if table in self._tables:
            self._remove(table)

    def keep(self, table: DataFrame) -> bool:
        """Retain a table until the application exits. Return False if it is not tracked here."""
        was_tracked = self._tables.pop(table, None) is not None
        self._holds_results |= was_tracked
        return was_tracked

    @contextmanager
    def for_now(self) -> Iterator[None]:
        """Delete the tables saved inside a ``with`` block when the block completes."""
        existing_tables = set(self._tables)
        yield
        for table in self._tables.keys() - existing_tables:
            self._remove(table)

    def close(self) -> None:
        if self._holds_results:
            for table in list(self._tables):
                self._remove(table)
        else:
            self._system.delete(self._location, True)
            self._system.cancelDeleteOnExit(self._location)

    def _remove(self, table: DataFrame) -> None:
        self._system.delete(
            _resolve_hadoop_path(self._spark, self._tables.pop(table))[1], True
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary table that is retained until the application exits."""
    return ScratchSpace(rows.sparkSession).save(rows)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small report DataFrame that Spark can read without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], spark_schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
