"""Code-to-label mappings and bitmask encoding of small sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS_PER_WORD = 63


def map_codes(code: Column, labels: Mapping, default: Column | str | int) -> Column:
    """Map a code to its label, or to ``default`` if the code is null or unmapped."""
    if not labels:
        return F.lit(default)
    (first_code, first_label), *remaining = labels.items()
    case_expr = F.when(code == first_code, first_label)
    for code_value, label in remaining:
        case_expr = case_expr.when(code == code_value, label)
    return case_expr.otherwise(default)


def build_bitmask(conditions: Mapping[int, Column]) -> Column:
    """Build a bitmask of the bits whose condition is true. Null conditions count as false."""
    bits = (
        F.when(condition, int(bit)).otherwise(0)
        for bit, condition in conditions.items()
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def has_any_bit(column: str, mask: int | Column) -> Column:
    """Check whether any bit in ``mask`` is set in a column."""
    return (
        F.col(column).bitwiseAND(mask if isinstance(mask, Column) else int(mask)) != 0
    )


class LabelSetEncoder:
    """Encodes subsets of a fixed list of labels as bitsets, stored as arrays of integers."""

    def __init__(self, labels: Sequence[str]) -> None:
        self._places = {label: bit_index for bit_index, label in enumerate(labels)}
        self._words = range(len(labels) // _BITS_PER_WORD + 1)

    def of(self, *labels: str) -> Column:
        """Return a literal bitset containing the given labels."""
        bits = sum(1 << self._places[label] for label in set(labels))
        words = (
            (bits >> _BITS_PER_WORD * i) % (1 << _BITS_PER_WORD) for i in self._words
        )
        return F.expr(f"array({', '.join(f'{word}L' for word in words)})")

    def union(self, bitsets: Column) -> Column:
        """Aggregate bitsets into their union. Null bitsets count as empty."""
        return F.array(
            *(F.coalesce(F.bit_or(bitsets[i]), F.lit(0)) for i in self._words)
        )

    def place(self, label: Column) -> Column:
        """Return a label's bit index, for use with ``has``."""
        return map_codes(label, self._places, 0)

    @staticmethod
    def has(column: str, bit_index: Column) -> Column:
        """Check whether a bitset column contains the label at ``bit_index``."""
        word = F.col(column)[(bit_index / _BITS_PER_WORD).cast("int")]
        return F.getbit(word, bit_index % _BITS_PER_WORD) == 1
