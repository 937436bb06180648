"""Test BPE encoding and decoding against the ``tokenizers`` reference implementation."""

import os
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldtally.llm import bpe
from fieldtally.llm.blocks import TextBlock
from fieldtally.llm.pretokens import character_classes
from fieldtally.llm.queries import token_digests
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, digest, create_docs_df, read_stored_rows
from tests.tables import make_dataframe

EDGE_CASE_FRAGMENTS = [
    *"' \n\t\x1c\x85 ́sS1²é中!=a",
    "'re",
    "'ll",
    "ve",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(folder):
    return Tokenizer.from_file(str(folder / bpe.DEFAULT_VOCABULARY))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def encode_block(vocabulary):
    encoder = bpe.TrieEncoder(vocabulary)
    classes = character_classes()
    return lambda texts: encoder.encode_texts(TextBlock.of(texts), classes).to_pylist()


def encode_with_reference(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encode_matches_reference_for_arbitrary_text(library, encode_block, texts):
    assert encode_block(texts) == encode_with_reference(library, texts)


def test_encode_matches_reference_for_single_and_concatenated_tokens(
    library, vocabulary, encode_block
):
    tokens = [token.decode(errors="ignore") for token in vocabulary.tokens]
    rng = Random(0)
    concatenations = (
        "".join(rng.choices(tokens, k=3)).replace(" ", "") for _ in range(20_000)
    )
    texts = [*tokens, *concatenations]
    assert encode_block(texts) == encode_with_reference(library, texts)


def test_edge_case_rows_round_trip(spark, library, vocabulary):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" * 50_001),
        (2, "=" * 999 + " " * 999),
        (3, "a <|endoftext|>'s"),
    ]
    encoded = bpe.encode(create_docs_df(spark, rows, "token_ids"), vocabulary)
    expected_ids = encode_with_reference(library, [text for _, text in rows])
    assert_rows_equal(
        encoded.select(
            "doc_id", "token_ids", bpe.decode(F.col("token_ids"), vocabulary)
        ),
        [
            (doc_id, ids, text or "")
            for (doc_id, text), ids in zip(rows, expected_ids, strict=True)
        ],
    )
    assert bpe.encode(create_docs_df(spark, []), vocabulary).isEmpty()


def test_decode_matches_reference_for_arbitrary_ids(spark, library, vocabulary):
    rng = Random(0)
    id_lists = [
        rng.choices([*range(300), 50_256, 60_000], k=n % 12) for n in range(3000)
    ]
    df = make_dataframe(
        spark, "ids array<int>", [(ids,) for ids in [*id_lists, None, [None, 64]]]
    )
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    decoded = df.repartition(2).select("ids", bpe.decode(F.col("ids"), vocabulary))
    assert_rows_equal(decoded, [*expected, (None, None), ([None, 64], "a")])


def test_rejects_unsupported_tokenizer(folder):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(folder / "word_bpe_49k.json")


def test_token_digests_on_sample_data(spark, library, sample):
    rows = read_stored_rows(sample, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for (doc_id, text), ids in zip(
            rows, encode_with_reference(library, dict(rows).values()), strict=True
        )
    ]
    assert_rows_equal(token_digests(spark, sample), expected)
