"""Compression-based toxicity scoring using toxic and non-toxic dictionaries.

One zstandard dictionary is trained per class, and every window of a text is compressed with both.
A window is flagged as toxic if its compressed length with the toxic dictionary and the bytes saved
over the non-toxic one both meet calibrated thresholds. Logistic regression converts the count and
percentage of flagged windows into a probability.

Abusive language makes up about one word in fifty of otherwise normal text. Each window is therefore
a single word, since incidental matches on neighbouring words would dominate a longer window. For
the same reason, the toxic dictionary holds the most discriminative words, not the most frequent.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.blocks import (
    BATCH_BYTES,
    BLOCK_BYTES,
    TextBlock,
    run_start_mask,
    expand_group_indices,
    with_computed_columns,
)
from fieldtally.llm.columns import utf8_bytes
from fieldtally.llm.hashing import NOT_ALPHANUMERIC, Words
from fieldtally.sources.workspace import materialize

SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 32 * 1024 * 1024
SAMPLE_TEXT_BYTES = 256 * 1024

_DICTIONARY_WINDOWS = 4_096
_WINDOWS_PER_TOXIC_TEXT = 8
_FOLDS = 4
# Search grid of window thresholds: (maximum compressed length, minimum bytes saved).
_THRESHOLDS = list(product(range(3, 11), range(1, 7)))
_RIDGE = 0.1
_SCORING_BYTES = BATCH_BYTES + BLOCK_BYTES
# Delimiters make a full-window match compress noticeably better than a partial match.
_OPEN, _CLOSE = b"\x01\x02\x03", b"\x04\x05\x06"
# zstandard stores very short inputs uncompressed, so each input is padded.
_FILLER = bytes(32)
_COMPRESSION = {"strategy": zstandard.STRATEGY_GREEDY, "search_log": 6, "min_match": 6}


@dataclass(frozen=True)
class _Windows:
    """Dictionary-encoded text windows, each with an index into ``distinct`` and a text index."""

    distinct: pa.Array
    window: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock) -> _Windows:
        words, counts = [], []
        for block in texts.split(BLOCK_BYTES):
            block_words = Words.of(block, NOT_ALPHANUMERIC)
            words.append(block_words.to_arrow())
            counts.append(block_words.counts)
        encoded = pa.concat_arrays(words).dictionary_encode()
        counts = np.concatenate(counts)
        text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_idx, counts)

    def where(self, mask: np.ndarray) -> _Windows:
        return replace(self, window=self.window[mask], text=self.text[mask])


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, windows: _Windows, is_toxic: np.ndarray) -> Dictionaries:
        """Build dictionaries of the most discriminative toxic and most frequent non-toxic windows.

        Each toxic text votes only for its top few windows, so its near-duplicates cannot add all
        of its words to the dictionary.
        """
        vocab_size = max(len(windows.distinct), 1)
        pairs = np.sort(windows.text.astype(np.int64) * vocab_size + windows.window)
        text_idx, window_idx = np.divmod(pairs[run_start_mask(pairs)], vocab_size)
        toxic_doc_freq = np.bincount(
            window_idx[is_toxic[text_idx]], minlength=vocab_size
        )
        non_toxic_doc_freq = np.bincount(
            window_idx[~is_toxic[text_idx]], minlength=vocab_size
        )
        freq_ratio = toxic_doc_freq / (non_toxic_doc_freq + 1)

        is_discriminative = is_toxic[text_idx] & (
            freq_ratio[window_idx] > max(1, 2 * _smoothed_odds(is_toxic))
        )
        text_idx = text_idx[is_discriminative]
        window_idx = window_idx[is_discriminative]
        window_idx = window_idx[np.lexsort((-freq_ratio[window_idx], text_idx))]
        _, rank = expand_group_indices(np.bincount(text_idx))
        max_ratio_in_text = freq_ratio[window_idx[np.arange(len(window_idx)) - rank]]
        is_selected = (rank < _WINDOWS_PER_TOXIC_TEXT) & (
            3 * freq_ratio[window_idx] >= max_ratio_in_text
        )
        votes = np.bincount(window_idx[is_selected], minlength=vocab_size)

        def build_dictionary(weights: np.ndarray) -> bytes:
            top_idx = np.argsort(weights, kind="stable")[-_DICTIONARY_WINDOWS:]
            top_words = windows.distinct.take(top_idx[weights[top_idx] > 0]).to_pylist()
            return b"".join(_OPEN + word + _CLOSE for word in top_words)

        return cls(
            build_dictionary(votes),
            build_dictionary(np.where(votes > 0, 0, non_toxic_doc_freq)),
        )

    def compare(self, windows: _Windows) -> np.ndarray:
        """Return a row for each window that compresses better with the toxic dictionary.

        Each row holds the text index, the compressed length and the bytes saved.
        """
        used_idx = np.flatnonzero(np.bincount(windows.window))
        inputs = [
            _OPEN + w + _CLOSE + _FILLER
            for w in windows.distinct.take(used_idx).to_pylist()
        ]
        length, bytes_saved = np.zeros((2, len(windows.distinct)), np.int32)
        length[used_idx] = _compressed_lengths(inputs, self.toxic)
        bytes_saved[used_idx] = (
            _compressed_lengths(inputs, self.ordinary) - length[used_idx]
        )
        candidates = windows.where(bytes_saved[windows.window] > 0)
        return np.column_stack(
            [candidates.text, length[candidates.window], bytes_saved[candidates.window]]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, thresholds for flagging windows, and logistic regression weights."""

    dictionaries: Dictionaries
    thresholds: tuple[int, int]
    weights: np.ndarray

    def scores(self, texts: TextBlock) -> np.ndarray:
        windows = _Windows.of(texts)
        features = _build_features(
            self.dictionaries.compare(windows), windows.counts, self.thresholds
        )
        return _sigmoid((features * self.weights).sum(axis=1))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    sample_text_bytes: int = SAMPLE_TEXT_BYTES,
) -> ToxicityModel:
    """Fit a model on whole texts, sampling up to ``sample_rows`` labelled ids and ``sample_bytes``.

    Labels are 0 or 1; null labels and ids are ignored, and an id with conflicting labels is toxic.
    Texts are deduplicated, and those larger than ``sample_text_bytes`` are excluded. The thresholds
    and regression weights are calibrated on folds held out from dictionary training. If either
    class is missing, the model always predicts the smoothed fraction of toxic labels.
    """
    eligible_docs = docs.where(F.length(utf8_bytes(text_col)) <= sample_text_bytes)
    examples = _get_labelled_texts(
        eligible_docs, labels, id_col, text_col, label_col, sample_rows
    )
    texts, is_toxic = _sample_examples(examples, sample_rows, sample_bytes)
    if is_toxic.all() or not is_toxic.any():
        intercept_only_weights = np.array([np.log(_smoothed_odds(is_toxic)), 0, 0])
        return ToxicityModel(
            Dictionaries(b"", b""), _THRESHOLDS[0], intercept_only_weights
        )

    windows = _Windows.of(texts)
    compression_stats = np.concatenate(
        [
            Dictionaries.train(windows.where(~held_out), is_toxic).compare(
                windows.where(held_out)
            )
            for held_out in (windows.text % _FOLDS == fold for fold in range(_FOLDS))
        ]
    )
    fits = [
        _fit_logistic(_build_features(compression_stats, windows.counts, t), is_toxic)
        for t in _THRESHOLDS
    ]
    best_idx = np.argmin([loss for loss, _ in fits])
    return ToxicityModel(
        Dictionaries.train(windows, is_toxic), _THRESHOLDS[best_idx], fits[best_idx][1]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the toxicity probability, computed from each text independently.

    Null and empty texts get the same score as any other text with no toxic windows.
    """
    return with_computed_columns(
        docs,
        F.lower(text_col),
        lambda texts: [model.scores(texts)],
        "score double",
        _SCORING_BYTES,
    )


def _get_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_ids: int,
) -> DataFrame:
    """Return lower-cased ``(text, toxic)`` rows for up to ``max_ids`` hash-sampled labelled ids."""
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"))
        .limit(max_ids)
    )
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select(utf8_bytes(F.lower("text")).alias("text"), "toxic")
    )


def _sample_examples(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> tuple[TextBlock, np.ndarray]:
    """Sample distinct texts and their labels in hash order, up to the row and byte limits.

    Only hashes and sizes pass through the single-partition window that enforces the byte limit.
    """
    deduplicated = materialize(
        examples.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("ticket", F.xxhash64("text"))
    )
    cumulative_window = Window.orderBy("ticket").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sampled_keys = (
        deduplicated.select("ticket", F.length("text").alias("size"))
        .orderBy("ticket")
        .limit(max_rows)
        .withColumn("bytes", F.sum("size").over(cumulative_window))
        .where(F.col("bytes") <= max_bytes)
    )
    sample = (
        deduplicated.join(F.broadcast(sampled_keys), "ticket", "semi")
        .toArrow()
        .sort_by("ticket")
    )
    return TextBlock.of(sample["text"].combine_chunks()), sample[
        "toxic"
    ].to_numpy().astype(bool)


def _compressed_lengths(inputs: list[bytes], dict_content: bytes) -> np.ndarray:
    """Return each input's compressed size minus that of the padding alone, with a minimum of 1."""
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    options = zstandard.ZstdCompressionParameters.from_level(
        5, dict_size=len(dict_content), **_COMPRESSION
    )
    dictionary.precompute_compress(compression_params=options)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=options
    ).compress
    lengths = np.fromiter(map(len, map(compress, inputs)), np.int64, len(inputs))
    return np.maximum(lengths - len(compress(_FILLER)), 1)


def _build_features(
    compression_stats: np.ndarray, counts: np.ndarray, thresholds: tuple[int, int]
) -> np.ndarray:
    """Build per-text features: an intercept and log1p of the toxic window count and percentage.

    The percentage is smoothed.
    """
    (text_idx, length, bytes_saved), (max_length, min_bytes_saved) = (
        compression_stats.T,
        thresholds,
    )
    flagged = (length <= max_length) & (bytes_saved >= min_bytes_saved)
    toxic_counts = np.bincount(text_idx[flagged], minlength=len(counts))
    toxic_pct = 100 * toxic_counts / (counts + 20)
    return np.column_stack(
        [np.ones(len(counts)), np.log1p(toxic_counts), np.log1p(toxic_pct)]
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with Newton's method and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + _RIDGE * weights
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        weights -= np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
    logits = features @ weights
    return np.logaddexp(0, np.where(labels, -logits, logits)).sum(), weights


def _smoothed_odds(is_toxic: np.ndarray) -> float:
    return (is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
