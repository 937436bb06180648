"""String column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_path_segment(path: Column | str) -> Column:
    """Return the path up to its first slash, or the whole path if it has none."""
    return F.substring_index(path, "/", 1)


def equals_ignoring_case(text: Column, expected: str) -> Column:
    """Check whether ``text`` equals ``expected``, ignoring case. Wildcards are not interpreted."""
    return text.rlike(rf"(?iu)\A{re.escape(expected)}\z")


def clip(value: Column, max_length: int) -> Column:
    """Cast a value to string and truncate it to ``max_length`` characters."""
    return F.substring(value.cast("string"), 1, max_length)


def whole_number(text: Column | str) -> Column:
    """Parse an integer such as ``40027810`` or a spreadsheet's ``40027810.0``; null if invalid."""
    return F.regexp_extract(text, r"\A *([0-9]+)(?:\.0*)? *\z", 1).try_cast("bigint")
