"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, tokenize.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All
but the last preserve their input columns, including extra ones. Empty input gives empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import bpe
from fieldtally.llm.columns import text_or_empty
from fieldtally.llm.decontamination import drop_contaminated
from fieldtally.llm.language import filter_by_language, train_language_model
from fieldtally.llm.near_duplicates import drop_near_duplicates
from fieldtally.llm.queries import read_table
from fieldtally.llm.secrets import redact_secrets
from fieldtally.session import build_session
from fieldtally.sources.paths import RunOwnedFolder, SharedPath
from fieldtally.sources.workspace import new_work_folder


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Null texts and texts without letters are dropped. Rows with no ``lang`` are still classified.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near duplicates, keeping the smallest id in each cluster.

    Texts without words and rows without an id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``. All rows are kept and nulls are preserved."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``; ``lossless`` flags whether they decode back to it.

    Null and empty texts produce no tokens.
    """
    vocabulary = bpe.Vocabulary.load()
    token_ids = F.col("token_ids")
    return (
        bpe.encode(docs, vocabulary)
        .withColumn("n_tokens", F.size(token_ids).cast("long"))
        .withColumn(
            "lossless", bpe.decode(token_ids, vocabulary) == text_or_empty("text")
        )
        .drop("text")
    )


STAGES = [
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's result as Parquet.

    Results go to ``output/<stage>``, by default in a new directory under ``spark.checkpoint.dir``.
    An interrupted run resumes after its last completed stage when given the same ``output``.
    """
    output_dir = SharedPath(spark, output or new_work_folder(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        commit_marker = output_dir / name / "finished"
        if not commit_marker.exists():
            attempt_dir = RunOwnedFolder(output_dir / name, "rows")
            stage(spark, docs, sf_dir).write.parquet(attempt_dir.uri)
            commit_marker.create_text(attempt_dir.name)
        docs = spark.read.parquet(f"{output_dir / name / commit_marker.read_text()}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder with the tables documents and benchmark")
    parser.add_argument(
        "output", help="folder for each stage's result; reuse it to continue a run"
    )
    args = parser.parse_args(argv)
    tokenized_docs = run(build_session("corpus pipeline"), args.corpus, args.output)
    n_documents, n_tokens = tokenized_docs.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"{n_documents} documents, {n_tokens or 0} tokens")


if __name__ == "__main__":
    main()
