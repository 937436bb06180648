"""End-to-end tests that the tokenized output reflects every pipeline stage, including edge cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldtally.llm import bpe
from tests.compare import assert_rows_equal
from tests.llm.corpus import LONG_TEXT, SYLLABLES, generate_text
from tests.tables import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
CONFLICTING_COLUMNS = ["score", "kept", "contaminated", "secrets", "row", "token_ids"]


def write_corpus(spark, corpus_dir, rows, benchmark_rows) -> str:
    extra_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    docs_df = make_dataframe(spark, DOCUMENT_SCHEMA, rows).withColumns(
        extra_columns | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    make_dataframe(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch, capsys
):
    benchmark_text = generate_text(500, 15)
    clean_rows = [
        (n, generate_text(n, 60, lang), lang) for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    clean_rows += [
        (30, LONG_TEXT, "aa"),
        (31, generate_text(31, 60), None),
        (None, generate_text(32, 60), "aa"),
    ]
    dropped_rows = [
        *((40 + n, text, "aa") for n, text in enumerate([None, "", "12 34"])),
        (43, "这是另一种文字" * 20, None),
        clean_rows[0],
        (44, f"{clean_rows[1][1]} zuber", "bb"),
        (45, f"{generate_text(45, 50)} {benchmark_text}", "aa"),
    ]
    # This credential is fake.
    secret_row = (50, f"{generate_text(50, 60)} password=not-a-real-one", "aa")
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *dropped_rows, secret_row],
        [(1, benchmark_text), (2, None)],
    )
    output_dir = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], raise_interrupted)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    completed_stages = [(name, raise_interrupted) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    tokens_df = corpus_pipeline.run(spark, corpus_dir, output_dir)

    decoded_text = bpe.decode(F.col("token_ids"), bpe.Vocabulary.load())
    expected = [*clean_rows, (50, f"{generate_text(50, 60)} [SECRET]", "aa")]
    assert_rows_equal(
        tokens_df.select(
            "doc_id",
            decoded_text,
            "lang",
            "n_chars",
            "lossless",
            *CONFLICTING_COLUMNS[:-1],
        ),
        [(*row, len(row[1]), True, *["own"] * 5) for row in expected],
    )

    corpus_pipeline.main([corpus_dir, output_dir])
    assert capsys.readouterr().out.startswith(f"{len(expected)} documents, ")


def test_handles_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert tokens_df.isEmpty() and "n_tokens" in tokens_df.columns
