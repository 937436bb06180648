"""Language identification with a byte-level recurrent network trained on the corpus's own labels.

Texts are split into fixed-length sequences so that short and long texts can be batched together.
The network classifies every byte, and a document's probabilities are the mean over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.blocks import TextBlock, expand_group_indices, with_computed_columns
from fieldtally.llm.gru import PADDING, ByteGru, train
from fieldtally.operators.skew import broadcast_if_small
from fieldtally.sources.workspace import materialize

UNDETERMINED = "und"
SAMPLE_ROWS = 20_000
SAMPLE_ROWS_PER_LANGUAGE = 1_000
EXCERPT_CHARS = 512
MIN_SCORE = 0.5

_SEQUENCE_BYTES = 64
_TRAINING_SEQUENCES = 64
_NOISE_SEQUENCES = 4
_SCORING_SEQUENCES = 512
_LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteGru

    def probabilities(self, block: TextBlock) -> np.ndarray:
        """Return the language probabilities for each text, or zeros for an empty text."""
        text_idx, sequence_idx = expand_group_indices(
            -(-block.sizes // _SEQUENCE_BYTES)
        )
        starts = block.offsets[text_idx] + sequence_idx * _SEQUENCE_BYTES
        ends = block.offsets[text_idx + 1]
        prob_sums = np.zeros((len(block), len(self.languages)))
        for batch_start in range(0, len(text_idx), _SCORING_SEQUENCES):
            batch = slice(batch_start, batch_start + _SCORING_SEQUENCES)
            tokens = _build_padded_sequences(block.data, starts[batch], ends[batch])
            byte_probs = (
                self.network.probabilities(tokens) * (tokens != PADDING)[:, None]
            )
            np.add.at(prob_sums, text_idx[batch], byte_probs.sum(axis=0).T)
        return np.minimum(prob_sums / np.maximum(block.sizes, 1)[:, None], 1)


def train_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
    sample_rows_per_language: int = SAMPLE_ROWS_PER_LANGUAGE,
    units: int = 8,
    steps: int = 300,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel | None:
    """Fit a model on a bounded sample of rows with a language label and at least one letter.

    Samples about ``sample_rows_per_language`` distinct texts per language, up to ``sample_rows`` in
    total, and takes ``excerpt_chars`` characters from each at a pseudo-random offset. Sampling is
    based on the text hash, so it is independent of row order, partitioning and duplicates. Returns
    None if no row qualifies.

    Eight ``units`` are enough for a few languages; increase ``units`` and ``steps`` for dozens.
    """
    valid_docs = labelled_docs.select(F.col(lang_col).cast("string"), text_col).toDF(
        "lang", "text"
    )
    valid_docs = valid_docs.where(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    text_hash = F.xxhash64("text")
    offset = F.pmod(
        text_hash, F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1
    )
    text_counts = valid_docs.groupBy("lang").agg(
        F.approx_count_distinct(text_hash).alias("texts")
    )
    sample = (
        valid_docs.join(broadcast_if_small(materialize(text_counts)), "lang")
        .withColumn("rank", F.pmod(text_hash, "texts"))
        .where(F.col("rank") < sample_rows_per_language)
        .select(
            "rank",
            "lang",
            F.substring("text", offset + 1, excerpt_chars).cast("binary"),
        )
        .distinct()
        .orderBy(1, 2, 3)
        .take(sample_rows)
    )
    examples = sorted({(lang, bytes(excerpt)) for _, lang, excerpt in sample})
    if not examples:
        return None
    languages, labels = np.unique([lang for lang, _ in examples], return_inverse=True)
    rng = np.random.default_rng(0)
    batches = _generate_training_batches(
        TextBlock.of([excerpt for _, excerpt in examples]), labels, rng
    )
    network = train(
        ByteGru.initial(len(languages), units, rng), batches, steps, _LEARNING_RATE
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_language(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language, and ``score``, its mean probability per byte.

    Ties are broken by language sort order. Text that is null or has no letters gets ``und`` with a
    score of 0, as does every row if ``model`` is None.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predict(block: TextBlock) -> tuple:
        probabilities = model.probabilities(block)
        predicted_langs = np.array(model.languages, object)[
            probabilities.argmax(axis=1)
        ]
        return np.where(
            block.sizes > 0, predicted_langs, UNDETERMINED
        ), probabilities.max(axis=1)

    valid_text = F.when(_has_letter(F.col(text_col)), F.col(text_col))
    return with_computed_columns(
        docs, valid_text, predict, "lang_pred string, score double", 2**20
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel | None,
    text_col: str = "text",
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts without letters are dropped; if
    ``model`` is None, that is the only filter applied.
    """
    if model is None:
        return docs.where(_has_letter(F.col(text_col)))
    packed_docs = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    is_target_language = F.col("lang_pred").isin(*(languages or model.languages))
    scored_docs = identify_language(packed_docs, model)
    return scored_docs.where(is_target_language & (F.col("score") >= min_score)).select(
        "row.*"
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _build_padded_sequences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(_SEQUENCE_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip").astype(np.intp), PADDING
    )


def _generate_training_batches(
    texts: TextBlock, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches indefinitely, sampling each language with equal probability.

    A few sequences per batch are random bytes with uniform targets, which trains the network to
    give low confidence to out-of-distribution text.
    """
    class_counts = np.bincount(labels)
    sampling_probs = 1 / (len(class_counts) * class_counts[labels])
    while True:
        text_idx = rng.choice(len(texts), _TRAINING_SEQUENCES, p=sampling_probs)
        crop_offsets = rng.integers(
            np.maximum(texts.sizes[text_idx] - _SEQUENCE_BYTES // 4, 1)
        )
        tokens = _build_padded_sequences(
            texts.data,
            texts.offsets[text_idx] + crop_offsets,
            texts.offsets[text_idx + 1],
        )
        targets = np.eye(len(class_counts), dtype=np.float32)[:, labels[text_idx]]
        tokens[:, :_NOISE_SEQUENCES] = rng.integers(
            PADDING, size=(_SEQUENCE_BYTES, _NOISE_SEQUENCES)
        )
        targets[:, :_NOISE_SEQUENCES] = 1 / len(class_counts)
        yield tokens, targets
