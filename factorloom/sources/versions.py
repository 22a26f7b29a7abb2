"""Versioned Parquet tables with atomic, numbered commits.

Nothing is overwritten. Each commit attempt writes to its own directory and adds a completion
marker last, so readers still see the earlier versions if a job fails midway, and a restarted job
can safely retry. A table has one writer at a time, which only deletes versions it wrote itself.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, struct
from pyspark.sql.types import StructType

from factorloom.sources import storage

_ATTEMPT_DIR_PATTERN = re.compile(r"(\d+)-[0-9a-f]{32}")
_METADATA_FILE = "_details.json"
_COMPLETE_MARKER = "_COMPLETE"
_DELETED_NAME = "_deleted"


class VersionedStore:
    """A directory of versions, each containing named tables and their metadata (``facts``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._complete: dict[int, str] = {}
        self._known_details: dict[int, dict] = {}
        self._own: dict[int, storage.TempDirectory] = {}
        self._is_writer = False

    def numbers(self) -> list[int]:
        """Return the committed version numbers, oldest first. The writer uses a cached listing."""
        for name in [] if self._is_writer else storage.list_dir(self.spark, self.path):
            match = _ATTEMPT_DIR_PATTERN.fullmatch(name)
            if match and int(match[1]) not in self._complete:
                if storage.exists(self.spark, f"{self.path}/{name}/{_COMPLETE_MARKER}"):
                    self._complete[int(match[1])] = f"{self.path}/{name}"
        return sorted(self._complete)

    def latest(self) -> int | None:
        return max(self.numbers(), default=None)

    def commit(self, number: int, tables: dict[str, DataFrame], **facts) -> None:
        """Commit version ``number``, or do nothing if it is already committed."""
        if number in self.numbers():
            return
        version_dir = storage.TempDirectory(self.spark, f"{self.path}/{number:010d}")
        try:
            for name, df in tables.items():
                df.write.parquet(f"{version_dir.path}/{name}")
        except Exception:
            version_dir.remove()
            raise
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        metadata_json = json.dumps({"schemas": schemas, "facts": facts})
        storage.write_small_file(
            self.spark, f"{version_dir.path}/{_METADATA_FILE}", metadata_json
        )
        storage.write_small_file(
            self.spark, f"{version_dir.path}/{_COMPLETE_MARKER}", ""
        )
        self._complete[number], self._own[number], self._is_writer = (
            version_dir.path,
            version_dir,
            True,
        )

    def expire(self, before: int) -> None:
        """Delete this instance's versions below ``before``. Those from earlier runs are kept."""
        for number in [number for number in self._own if number < before]:
            del self._complete[number]
            self._known_details.pop(number, None)
            self._own.pop(number).remove()

    def append(self, tables: dict[str, DataFrame], **facts) -> int:
        """Commit the next version and return its number."""
        number = max(self.numbers(), default=-1) + 1
        self.commit(number, tables, **facts)
        return number

    def facts(self, number: int) -> dict:
        return self._details(number)["facts"]

    def read(self, name: str, numbers: int | Iterable[int] | None = None) -> DataFrame:
        """Read table ``name`` from one version or the union of several (all by default)."""
        if numbers is None:
            numbers = self.numbers()
        numbers = [numbers] if isinstance(numbers, int) else list(numbers)
        if not numbers:
            raise FileNotFoundError(f"no complete version to read in {self.path}")
        schema = StructType.fromJson(self._details(numbers[-1])["schemas"][name])
        paths = [f"{self._folder(number)}/{name}" for number in numbers]
        return self.spark.read.schema(schema).parquet(*paths)

    def _folder(self, number: int) -> str:
        if number not in self._complete and number not in self.numbers():
            raise FileNotFoundError(f"{self.path} has no complete version {number}")
        return self._complete[number]

    def _details(self, number: int) -> dict:
        if number not in self._known_details:
            metadata_json = storage.read_small_file(
                self.spark, f"{self._folder(number)}/{_METADATA_FILE}"
            )
            self._known_details[number] = json.loads(metadata_json)
        return self._known_details[number]


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent deltas.

    An upsert writes only the changed rows. Once ``max_pending`` deltas have accumulated, the next
    upsert compacts them into a new snapshot, which bounds the number of rows a read merges per key.
    A writer retains its last ``keep_snapshots`` snapshots and later deltas, or everything if None.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        max_pending: int = 16,
        keep_snapshots: int | None = 2,
    ):
        self.versions = VersionedStore(spark, path)
        self.keys = keys
        self.max_pending = max_pending
        self.keep_snapshots = keep_snapshots

    def upsert(
        self, changes: DataFrame, batch_id: int, delete_where: str = "false"
    ) -> None:
        """Upsert rows by key, deleting the keys of rows that match ``delete_where``.

        Idempotent: replaying a ``batch_id`` has no effect.
        """
        active_versions = self._live()
        if active_versions and batch_id <= active_versions[-1]:
            return
        changes = changes.withColumn(_DELETED_NAME, expr(delete_where))
        is_snapshot = False
        if len(active_versions) > self.max_pending:
            merged_df = self._merge(
                [*(self.versions.read("rows", n) for n in active_versions), changes]
            )
            changes, is_snapshot = merged_df, True
        self.versions.commit(batch_id, {"rows": changes}, snapshot=is_snapshot)
        if is_snapshot and self.keep_snapshots:
            snapshots = [
                n for n in self.versions.numbers() if self.versions.facts(n)["snapshot"]
            ]
            if len(snapshots) >= self.keep_snapshots:
                self.versions.expire(before=snapshots[-self.keep_snapshots])

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``."""
        version_dfs = [self.versions.read("rows", number) for number in self._live()]
        if not version_dfs:
            raise FileNotFoundError(
                f"no complete version to read in {self.versions.path}"
            )
        return self._merge(version_dfs, only)

    def _live(self) -> list[int]:
        """Return the version numbers of the latest snapshot and all subsequent deltas."""
        active_versions = []
        for number in reversed(self.versions.numbers()):
            active_versions.insert(0, number)
            if self.versions.facts(number)["snapshot"]:
                break
        return active_versions

    def _merge(
        self, version_dfs: list[DataFrame], only: DataFrame | None = None
    ) -> DataFrame:
        indexed_dfs = (
            df.withColumn("_layer", lit(i)) for i, df in enumerate(version_dfs)
        )
        rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), indexed_dfs
        )
        if only is not None:
            rows = rows.join(only, self.keys, "left_semi")
        if len(version_dfs) > 1:
            latest_row = max_by(struct(*rows.columns), "_layer").alias("_row")
            rows = rows.groupBy(*self.keys).agg(latest_row).select("_row.*")
        if _DELETED_NAME in rows.columns:
            rows = rows.filter(f"{_DELETED_NAME} IS NOT TRUE")
        return rows.select(
            *(name for name in version_dfs[0].columns if name != _DELETED_NAME)
        )


class DailyLog:
    """An append-only table with an integer ``day`` column that supports reading by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedStore(spark, path)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows``, which is evaluated twice. Replaying a ``batch_id`` has no effect."""
        daily_counts = [list(row) for row in rows.groupBy("day").count().collect()]
        self.versions.commit(
            batch_id, {"rows": rows.sortWithinPartitions("day")}, per_day=daily_counts
        )

    def rows_per_day(self, batch_id: int | None = None) -> Counter[int]:
        """Return the row count per day for one batch, or for the whole log by default."""
        counts = Counter()
        for number in self.versions.numbers() if batch_id is None else [batch_id]:
            counts.update(dict(self.versions.facts(number)["per_day"]))
        return counts

    def read(self, days: Iterable[int], before: float = math.inf) -> DataFrame:
        """Read ``days`` from batches with ids below ``before``, pruning batches with no matches."""
        days, numbers = set(days), [
            number for number in self.versions.numbers() if number < before
        ]
        matching_versions = [
            number for number in numbers if days & self.rows_per_day(number).keys()
        ]
        rows = self.versions.read("rows", matching_versions or numbers[-1:])
        return rows.filter(f"day IN ({', '.join(map(str, days))})" if days else "false")
