"""Skewed key detection and skew-tolerant joins.

In outreach logs, catch-all person records and test contacts account for a large share of all rows.
Aggregations tolerate this because Spark partially aggregates before the shuffle. Windows and
row-level joins do not, so they use ``find_skewed_keys`` to decide which keys to split across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.sources.workspace import materialize

CROWDED_ROWS_SETTING = "spark.fieldtally.crowdedKeyRows"
DEFAULT_CROWDED_ROWS = 50_000
IS_CROWDED = "_crowded"

TINY_TABLE_BYTES = 256 * 1024
MAX_BROADCAST_ROWS = 500_000

TASK_INPUT_SETTING = "spark.fieldtally.taskInputBytes"
DEFAULT_TASK_INPUT_BYTES = 2 * 1024 * 1024
MAX_SIZED_PARTITIONS = 20_000

# The sample fraction is chosen so that a key at the skew threshold appears about this many times.
_SIGHTINGS_OF_CROWDED_KEY = 50
_SALT = "_salt"

# Only these nodes have a measured size. A cache or checkpoint can inherit a poor join estimate.
_STORED_TABLES = ("LogicalRelation", "HiveTableRelation", "DataSourceV2ScanRelation")
_UNKNOWN_BYTES = 2**63 - 1


@dataclass(frozen=True)
class SkewedKeys:
    """The skewed values of a set of key columns, stored as a DataFrame of hashes."""

    keys: Sequence[str]
    hashes: DataFrame

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the boolean skew flag ``IS_CROWDED`` to a DataFrame that has the key columns."""
        joined = rows.join(
            self.hashes, F.xxhash64(*self.keys) == F.col(IS_CROWDED), "left"
        )
        return joined.withColumn(IS_CROWDED, F.col(IS_CROWDED).isNotNull())


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> SkewedKeys | None:
    """Return all skewed keys, with no limit on their number, or None if there are none.

    A key is skewed once its row count reaches roughly ``spark.fieldtally.crowdedKeyRows``, or
    ``threshold`` if lower. The result only selects between two exact strategies, so it is estimated
    from a sample. This triggers a Spark job: pass rows that are cheap to compute, such as a scan.
    """
    threshold = min(_get_skew_threshold(rows), threshold or math.inf)
    min_sample_count = min(_SIGHTINGS_OF_CROWDED_KEY, threshold)
    hashes = materialize(
        rows.select(*keys)
        .sample(min_sample_count / threshold, seed=0)
        .groupBy(F.xxhash64(*keys).alias(IS_CROWDED))
        .count()
        .where(F.col("count") >= min_sample_count)
        .drop("count")
    )
    return None if hashes.isEmpty() else SkewedKeys(keys, broadcast_if_small(hashes))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    skewed_keys: SkewedKeys | None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join with salting to distribute each skewed key in ``rows`` across all tasks.

    ``lookup`` should have few rows per key; its rows for skewed keys are replicated once per
    shuffle partition. The salt hashes the row (or only its ``spread_by`` columns) and its source
    partition id, so unlike a random salt it is deterministic across task retries. Inner, left,
    semi and anti joins are exact; a right join can also return unmatched replicas.
    """
    if skewed_keys is None:
        return rows.join(lookup, list(keys), how)
    num_salts = (
        F.when(F.col(IS_CROWDED), get_shuffle_partitions(rows))
        .otherwise(1)
        .cast("long")
    )
    salt = F.pmod(
        F.xxhash64(*(spread_by or rows.columns), F.spark_partition_id()), num_salts
    )
    salted = skewed_keys.mark(rows).withColumn(_SALT, salt).drop(IS_CROWDED)
    replicated = (
        skewed_keys.mark(lookup)
        .withColumn(_SALT, _explode_range(num_salts))
        .drop(IS_CROWDED)
    )
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a narrow, materialized ``lookup``, by broadcast if small or by ``salted_join`` if not.

    In both cases, no single task receives all the rows of a skewed key.
    """
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, find_skewed_keys(rows, keys), spread_by)


def many_to_many_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate and left join two DataFrames that can both have many rows per key.

    Skew is measured by the product of a key's left and right row counts. Skewed keys are salted
    over a 2D grid of tiles: each left row is replicated across one grid row and each right row
    across one grid column, so every pair is joined exactly once.
    """
    threshold = _get_skew_threshold(left)
    tile_key = ["_tile_row", "_tile_column"]
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    counts = tagged_keys.groupBy(*keys).agg(
        F.count_if("_left").alias("_lefts"),
        F.count_if(~F.col("_left")).alias("_rights"),
    )
    pair_count = F.greatest("_lefts", F.lit(1.0)) * F.greatest("_rights", F.lit(1.0))
    skewed_counts = broadcast_if_small(
        materialize(counts.where(pair_count > threshold))
    )
    grid_height, grid_width = (
        F.greatest(F.ceil(F.col(count_col) / math.sqrt(threshold)), F.lit(1))
        for count_col in ("_lefts", "_rights")
    )

    def assign_tiles(
        side: DataFrame,
        salt_col: str,
        num_salts: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> DataFrame:
        return (
            side.distinct()
            .join(skewed_counts, list(keys), "left")
            .withColumn(salt_col, F.pmod(F.xxhash64(*side.columns), num_salts))
            .withColumn(replica_col, _explode_range(num_replicas))
            # Use a fixed partition count; otherwise AQE would coalesce tiles by input size.
            .repartition(get_shuffle_partitions(side), *keys, *tile_key)
        )

    tiled_right = assign_tiles(
        right, tile_key[1], grid_width, tile_key[0], grid_height
    ).drop("_lefts", "_rights")
    tiled_right = tiled_right.withColumn("_matched", F.lit(True))
    return (
        assign_tiles(left, tile_key[0], grid_height, tile_key[1], grid_width)
        .join(tiled_right, [*keys, *tile_key], "left")
        .where(F.col("_matched") | (F.coalesce("_rights", F.lit(0)) == 0))
        .drop(*tile_key, "_lefts", "_rights", "_matched")
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row like a window, without moving a whole group to one task.

    Pass each aggregate as ``name=(function, value)``, where the function can merge its own partial
    results: ``min``, ``max`` or ``sum``. Groups are salted by a hash of the ``spread_by`` columns,
    which should vary within a group, so the final merge reads only one partial aggregate per salt.
    Rows with a null key are dropped.
    """
    salted = rows.withColumn(
        _SALT, F.pmod(F.xxhash64(*spread_by), F.lit(get_shuffle_partitions(rows)))
    )
    group_window = Window.partitionBy(*keys)
    aggregated = (
        salted.groupBy(*keys, _SALT)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    return salted.join(aggregated, [*keys, _SALT]).drop(_SALT)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise return it unchanged.

    Plan statistics are enough for tiny tables. Larger or unknown sizes trigger a row count.
    """
    return F.broadcast(rows) if _is_broadcastable(rows) else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame) -> int:
    """One partition per ``spark.fieldtally.taskInputBytes`` of the tables that rows are read from.

    Small tables still get one per core. The session's own number is taken where sizes are unknown,
    and is the only way past ``MAX_SIZED_PARTITIONS``. This runs no job.
    """
    spark = rows.sparkSession
    default_partitions = get_shuffle_partitions(rows)
    source_bytes = _get_source_size_bytes(rows)
    if source_bytes is None:
        return default_partitions
    bytes_per_task = int(
        spark.conf.get(TASK_INPUT_SETTING, str(DEFAULT_TASK_INPUT_BYTES))
    )
    min_partitions = min(default_partitions, spark.sparkContext.defaultParallelism)
    max_partitions = max(default_partitions, MAX_SIZED_PARTITIONS)
    return min(
        max(math.ceil(source_bytes / bytes_per_task), min_partitions), max_partitions
    )


def _get_source_size_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the sources, or None unless all are stored tables of known size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    tables = [leaves.apply(i) for i in range(leaves.size())]
    if any(table.nodeName() not in _STORED_TABLES for table in tables):
        return None
    total_bytes = sum(map(_estimate_plan_bytes, tables))
    return total_bytes if total_bytes < _UNKNOWN_BYTES else None


def _is_broadcastable(rows: DataFrame) -> bool:
    is_tiny = (
        _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan())
        <= TINY_TABLE_BYTES
    )
    return is_tiny or rows.count() <= MAX_BROADCAST_ROWS


def _get_skew_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(CROWDED_ROWS_SETTING, str(DEFAULT_CROWDED_ROWS))
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _estimate_plan_bytes(plan) -> int:
    """Return Spark's size estimate for a logical plan, which is very large without statistics."""
    return int(str(plan.stats().sizeInBytes()))
