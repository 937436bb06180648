"""A Parquet table with exactly-once upserts of named deliveries.

Parquet files are immutable, and overwriting a table while reading it loses data if the job fails.
Each merge therefore writes a new directory, then commits a small JSON manifest listing the table's
directories and merged deliveries. Changes are not visible until the manifest is written.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtally.sources.batch_table import filter_by_key_hash
from fieldtally.sources.paths import RunOwnedFolder, SharedPath
from fieldtally.sources.schemas import as_schema, create_empty_df

_BUCKET_COLUMN = "bucket"
# Each task writes one file per bucket. Above this limit, rebalance by bucket before writing.
_MAX_FILES_PER_TASK = 16


@dataclass(frozen=True)
class _Commit:
    bucketed_by: str | None
    number: int = 0
    deliveries: list[str] = field(default_factory=list)
    last_batch: int = -1
    buckets: dict[str, str] = field(default_factory=dict)
    pending: list[str] = field(default_factory=list)

    @property
    def folders(self) -> set[str]:
        return {*self.buckets.values(), *self.pending}


def day_bucket(time_column: str) -> str:
    """Return SQL that buckets a date or timestamp column by day. Nulls map to 1970-01-01."""
    return f"coalesce(unix_date(to_date(`{time_column}`)), 0)"


class UpsertTable:
    """A single-writer table that merges existing and incoming rows using ``combine``.

    ``combine`` reduces a DataFrame with the table's schema to the rows to keep, and must give the
    same result whether it is applied once or incrementally. Two options avoid rewriting the whole
    table on each merge:

    * ``bucket`` is a SQL expression mapping the key to a bounded integer. It partitions the table
      so that only the affected buckets are rewritten. Use it when incoming keys are clustered.
    * ``max_pending`` allows that many deliveries to be stored as deltas and merged on read before
      they are all compacted into the table. Use it when incoming keys are scattered.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        bucket: str | None = None,
        max_pending: int = 0,
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._commits = self._root / "commits"
        self._schema = as_schema(schema)
        self._combine = lambda df: combine(df).select(self._schema.names)
        self._bucket = bucket
        self._max_pending = max_pending
        self._own_folders: list[RunOwnedFolder] = []
        versions = (name.removesuffix(".json") for name in self._commits.children())
        self._last_seen = max(
            (int(version) for version in versions if version.isdigit()), default=0
        )

    def deliveries(self) -> list[str]:
        """Return the names of the committed deliveries, oldest first."""
        return self._last_commit().deliveries

    def is_empty(self) -> bool:
        """Return whether the table has no committed data directories."""
        return not self._last_commit().folders

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        commit = self._last_commit()
        compacted_df = self._read_buckets(commit, commit.buckets)
        if not commit.pending:
            return compacted_df
        return self._combine(compacted_df.union(self._read(commit.pending)))

    def like(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows, uncombined, whose ``keys`` hash matches a row in ``lookup_df``.

        Only the buckets present in ``lookup_df`` are scanned. It is evaluated twice, so
        materialize it first.
        """
        commit = self._last_commit()
        if not commit.folders:
            return create_empty_df(self._spark, self._schema)
        bucket_sizes = dict(lookup_df.groupBy(self._bucket_number()).count().collect())
        compacted_df = self._read_buckets(
            commit, set(map(str, bucket_sizes)) & commit.buckets.keys()
        )
        pending_df = self._read(
            commit.pending, F.col(_BUCKET_COLUMN).isin(list(bucket_sizes))
        )
        return filter_by_key_hash(
            compacted_df.union(pending_df), lookup_df, sum(bucket_sizes.values()), keys
        )

    def merge(self, delivery: str, changes_df: DataFrame, again: bool = False) -> None:
        """Upsert a delivery, skipping it if already committed unless ``again`` is set."""
        if again or delivery not in self.deliveries():
            commit = self.prepare(delivery, changes_df)
            commit()

    def prepare(self, delivery: str, changes_df: DataFrame) -> Callable[[], None]:
        """Stage a delivery and return a function that commits it.

        This allows several tables to be written concurrently and committed in a specific order.
        """
        last_commit = self._last_commit()
        deliveries = list(dict.fromkeys([*last_commit.deliveries, delivery]))
        return partial(
            self._publish,
            self._write(replace(last_commit, deliveries=deliveries), changes_df),
        )

    def merge_batch(self, batch_id: int, changes_df: DataFrame) -> None:
        """Upsert a streaming micro-batch, skipping replays of committed batches."""
        last_commit = self._last_commit()
        if batch_id > last_commit.last_batch:
            self._publish(
                self._write(replace(last_commit, last_batch=batch_id), changes_df)
            )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete while the table is idle."""
        in_use = {"commits", *self._last_commit().folders}
        return [
            (self._root / name).uri
            for name in self._root.children()
            if name not in in_use
        ]

    def _write(self, base: _Commit, changes_df: DataFrame) -> _Commit:
        if base.bucketed_by != self._bucket:
            raise ValueError(
                f"{self._root} is bucketed by {base.bucketed_by}, not {self._bucket}"
            )
        version = base.number + 1
        folder = RunOwnedFolder(self._root, f"{version:08d}")
        self._own_folders.append(folder)
        changes_df = changes_df.select(self._schema.names)
        if len(base.pending) < self._max_pending:
            self._in_bucket_order(self._combine(changes_df)).write.parquet(folder.uri)
            return replace(base, number=version, pending=[*base.pending, folder.name])
        self._rewrite(base, changes_df.union(self._read(base.pending)), folder)
        written_buckets = dict.fromkeys(
            folder.partition_values(_BUCKET_COLUMN), folder.name
        )
        return replace(
            base, number=version, buckets=base.buckets | written_buckets, pending=[]
        )

    def _publish(self, commit: _Commit) -> None:
        previous_commit = self._last_commit()
        self._commit_file(commit.number).create_text(json.dumps(asdict(commit)))
        self._remove_own_folders(keep=previous_commit.folders | commit.folders)

    def _rewrite(
        self, commit: _Commit, changes_df: DataFrame, folder: SharedPath
    ) -> None:
        """Rewrite the affected buckets, merging their existing rows with the changes."""
        bucket = self._bucket_number()
        affected_buckets = {"0"}
        if self._bucket is not None:
            affected_buckets = {
                str(bucket_id)
                for (bucket_id,) in changes_df.select(bucket).distinct().collect()
            }
        existing_df = self._read_buckets(
            commit, affected_buckets & commit.buckets.keys()
        )
        merged_df = self._combine(existing_df.union(changes_df)).withColumn(
            _BUCKET_COLUMN, bucket
        )
        if len(affected_buckets) > _MAX_FILES_PER_TASK:
            merged_df = merged_df.hint("rebalance", _BUCKET_COLUMN)
        merged_df.write.partitionBy(_BUCKET_COLUMN).parquet(folder.uri)

    def _bucket_number(self) -> Column:
        return F.expr(self._bucket or "0").cast("long")

    def _in_bucket_order(self, df: DataFrame) -> DataFrame:
        """Add the bucket column to pending rows and sort by it, so scans can skip other buckets."""
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket_number())
        return (
            bucketed_df
            if self._bucket is None
            else bucketed_df.sortWithinPartitions(_BUCKET_COLUMN)
        )

    def _remove_own_folders(self, keep: set[str]) -> None:
        """Delete this run's superseded directories, keeping the previous commit's for readers."""
        for folder in [
            folder for folder in self._own_folders if folder.name not in keep
        ]:
            folder.remove()
            self._own_folders.remove(folder)

    def _last_commit(self) -> _Commit:
        while self._commit_file(self._last_seen + 1).exists():
            self._last_seen += 1
        if self._last_seen == 0:
            return _Commit(bucketed_by=self._bucket)
        return _Commit(**json.loads(self._commit_file(self._last_seen).read_text()))

    def _commit_file(self, version: int) -> SharedPath:
        return self._commits / f"{version:08d}.json"

    def _read_buckets(self, commit: _Commit, buckets: Iterable[str]) -> DataFrame:
        return self._read(
            f"{commit.buckets[bucket]}/{_BUCKET_COLUMN}={bucket}" for bucket in buckets
        )

    def _read(
        self, folders: Iterable[str], predicate: Column | str = "true"
    ) -> DataFrame:
        paths = [(self._root / folder).uri for folder in folders]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        read_schema = StructType([*self._schema]).add(_BUCKET_COLUMN, "long")
        return (
            self._spark.read.schema(read_schema)
            .parquet(*paths)
            .where(predicate)
            .drop(_BUCKET_COLUMN)
        )
