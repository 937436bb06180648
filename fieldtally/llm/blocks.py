"""Apply NumPy functions to a text column in blocks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fieldtally.llm.columns import utf8_bytes

# Small enough for per-byte and per-word arrays to fit in the CPU cache.
BLOCK_BYTES = 256 * 1024
# Size limit for each Arrow batch that Spark sends to a Python worker.
BATCH_BYTES = 4 * 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class TextBlock:
    """Texts in a contiguous byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str | bytes]) -> TextBlock:
        """Build a block from non-null texts. An Arrow array's data buffer is not copied."""
        texts = pa.array(texts, pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def split(self, max_bytes: int) -> Iterator[TextBlock]:
        """Split into blocks at text boundaries. Only a single-text block can exceed ``max_bytes``."""
        start = 0
        while start < len(self):
            max_end = (
                np.searchsorted(self.offsets, self.offsets[start] + max_bytes, "right")
                - 1
            )
            end = max(start + 1, max_end)
            bounds = self.offsets[start : end + 1]
            yield TextBlock(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])
            start = end


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already configured.

    Both the executor and its Python workers keep several times their largest batch in memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def with_computed_columns(
    df: DataFrame,
    text_col: Column | str,
    compute: Callable[[TextBlock], Sequence],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl``; ``compute`` must return one value per text for each.

    Only the text column is sent to Python, with nulls as empty strings. Existing columns with the
    same names are overwritten.
    """
    use_small_batches(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in TextBlock.of(texts).split(block_bytes):
                columns = zip(compute(block), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in downstream filters.
    struct_col = schema.names[0]
    return df.withColumn(
        struct_col, compute_udf.asNondeterministic()(utf8_bytes(text_col))
    ).withColumns({name: F.col(struct_col)[name] for name in schema.names})


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, with the total as the last element."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
