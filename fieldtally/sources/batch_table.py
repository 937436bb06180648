"""A Parquet table for streaming appends, with one partition per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtally.sources.paths import SharedPath
from fieldtally.sources.schemas import as_schema, create_empty_df

MAX_BROADCAST_KEYS = 2_000_000


def filter_by_key_hash(
    stored_df: DataFrame, lookup_df: DataFrame, lookup_count: int, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``stored_df`` to ``lookup_df`` on the hash of ``keys``.

    The result contains every row with matching keys, including null keys, plus rare false
    positives from hash collisions. ``lookup_count`` is the row count of ``lookup_df``; when it is
    small enough, the hashes are broadcast to avoid shuffling ``stored_df``.
    """
    key_hash = F.xxhash64(*keys)
    lookup_hashes = lookup_df.select(key_hash.alias("wanted_hash"))
    if lookup_count <= MAX_BROADCAST_KEYS:
        lookup_hashes = F.broadcast(lookup_hashes)
    return stored_df.join(lookup_hashes, key_hash == F.col("wanted_hash"), "semi")


class BatchTable:
    """A Parquet table partitioned by ``batch=<id>``.

    Writes are idempotent: a replayed batch overwrites its own partition.

    If ``dated_by`` names a time column, each batch is also partitioned by month and sorted by day,
    so lookups in earlier batches can prune partitions and row groups by date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        dated_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = as_schema(schema)
        self._dated_by = dated_by

    def write(self, batch_id: int, df: DataFrame) -> None:
        df = df.select(self._schema.names)
        writer = df.write
        if self._dated_by is not None:
            writer = (
                df.withColumn("day", F.to_date(self._dated_by))
                .withColumn("month", F.trunc("day", "month"))
                .sortWithinPartitions("month", "day")
                .write.partitionBy("month")
            )
        writer.mode("overwrite").parquet((self._root / f"batch={batch_id}").uri)

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._stored(self._batch_ids()).select(self._schema.names)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single previously written batch."""
        return self._stored([batch_id]).select(self._schema.names)

    def has_batches_before(self, batch_id: int) -> bool:
        return any(stored_id < batch_id for stored_id in self._batch_ids())

    def earlier(self, batch_id: int, days_df: DataFrame | None = None) -> DataFrame:
        """Read the batches before ``batch_id``, optionally filtered by date.

        ``days_df`` has a single column of dates to keep. Rows with a null date are always kept.
        """
        df = self._stored(
            [stored_id for stored_id in self._batch_ids() if stored_id < batch_id]
        )
        if days_df is not None:
            # Safe to collect: the number of distinct dates stays small regardless of row count.
            days = [day for (day,) in days_df.dropna().distinct().collect()]
            months = sorted({day.replace(day=1) for day in days})
            df = df.where(F.col("month").isin(months) | F.col("month").isNull()).where(
                F.col("day").isin(days) | F.col("day").isNull()
            )
        return df.select(self._schema.names)

    def earlier_like(
        self, batch_id: int, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return rows from earlier batches whose key hash matches a row in ``lookup_df``.

        ``lookup_df`` is evaluated more than once, so it should be cached.
        """
        days_df = (
            None
            if self._dated_by is None
            else lookup_df.select(F.to_date(self._dated_by))
        )
        return filter_by_key_hash(
            self.earlier(batch_id, days_df), lookup_df, lookup_df.count(), keys
        )

    def _batch_ids(self) -> list[int]:
        return [int(value) for value in self._root.partition_values("batch")]

    def _stored(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = self._schema
        if self._dated_by is not None:
            schema = StructType([*schema, *as_schema("day date, month date")])
        if not batch_ids:
            return create_empty_df(self._spark, schema)
        paths = [(self._root / f"batch={batch_id}").uri for batch_id in batch_ids]
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._root.uri)
            .parquet(*paths)
        )
