"""Small synthetic corpora of meaningless words generated from syllables."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_dataframe

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "ru", "se", "ti", "wo"],
    "bb": ["sch", "ung", "ei", "keit", "zu", "ber", "ö", "ach"],
    "cc": ["eau", "qué", "oi", "ment", "le", "ç", "ier", "on"],
}


def words(seed: int, count: int, lang: str = "aa") -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(seed: int, count: int, lang: str = "aa") -> str:
    return " ".join(words(seed, count, lang))


LONG_TEXT = generate_text(999, 90_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !?",
    "nul\0byte é É 😀 中文\u00a0\u2028 İ",
    LONG_TEXT,
]
# All edge-case texts, a duplicate row, an ID with two different texts and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9000),
    *[(9100, generate_text(9100, 40))] * 2,
    (9101, generate_text(9101, 40)),
    (9101, generate_text(9102, 40)),
    (None, generate_text(9103, 40)),
]


def create_docs_df(
    spark: SparkSession, rows: list[tuple], *extra_column_names: str
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with the given extra columns."""
    extra_columns = dict.fromkeys(extra_column_names, F.lit("own"))
    return (
        make_dataframe(spark, DOCS_SCHEMA, rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


def read_stored_rows(input_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{input_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
