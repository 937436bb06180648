"""A date-partitioned Parquet table with per-partition overwrites."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldtally.sources.paths import SharedPath
from fieldtally.sources.schemas import as_schema, create_empty_df


class DailyTable:
    """A table partitioned as ``<day column>=<date>``, so date filters can prune partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, day_column: str
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = as_schema(schema)
        self._day_column = day_column

    def days(self) -> list[date]:
        """Return the existing partition dates in ascending order."""
        return [
            date.fromisoformat(day)
            for day in self._root.partition_values(self._day_column)
        ]

    def read(self) -> DataFrame:
        if not self.days():
            return create_empty_df(self._spark, self._schema)
        df = self._spark.read.schema(self._schema).parquet(self._root.uri)
        return df.select(self._schema.names)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving the others unchanged."""
        (
            df.select(self._schema.names)
            .hint("rebalance", self._day_column)
            .write.partitionBy(self._day_column)
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .parquet(self._root.uri)
        )

    def empty_days(self, days: Iterable[date]) -> None:
        """Truncate date partitions, which the dynamic overwrite in ``replace_days`` cannot do."""
        empty_df = create_empty_df(self._spark, self._schema).drop(self._day_column)
        for day in days:
            empty_df.write.mode("overwrite").parquet(
                (self._root / f"{self._day_column}={day}").uri
            )
