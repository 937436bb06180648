"""Byte-level BPE encoding and decoding. The encoder tokenizes each shared prefix only once.

Removing the last token of an encoding gives the encoding of the remaining prefix. Each prefix can
therefore be represented by its last token: the suffix token that BPE would not merge with the last
token before it (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each task builds
a trie of its distinct words and computes these last tokens in a depth-first traversal.
No shuffle is required.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.blocks import (
    BATCH_BYTES,
    BLOCK_BYTES,
    TextBlock,
    with_computed_columns,
)
from fieldtally.llm.columns import long_array
from fieldtally.llm.pretokens import character_classes, split_words
from fieldtally.llm.spans import let

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Bytes of text encoded per trie pass, and the maximum number of words per in-memory subtrie.
_ENCODING_BLOCK_BYTES = BATCH_BYTES + BLOCK_BYTES
_SUBTRIE_WORDS = 500
_WORD_END = -1
# Bytes stored unescaped in vocabulary files; the rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by ID, ``(left, right, result)`` merges in rank order, and special tokens."""

    tokens: Sequence[bytes]
    merges: Sequence[tuple[int, int, int]]
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to the one in ``$TOKENIZER_DIR``.

        Raises ``ValueError`` unless it is plain byte-level BPE. Truncation and padding are ignored.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        spec = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        vocab = spec["model"]["vocab"]
        specials = {
            added["content"].encode(): added["id"] for added in spec["added_tokens"]
        }
        tokens = {token_id: text for text, token_id in specials.items()}
        for text, token_id in vocab.items():
            if token_id not in tokens:
                tokens[token_id] = text.translate(byte_decoder).encode("latin-1")
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        if len({result for _, _, result in merges}) < len(merges):
            raise ValueError(f"{path} makes some token by more than one merge")
        return cls(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            merges,
            specials,
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column. Special tokens are recognized in the text but never inserted.

    Null or empty text yields an empty array, and invalid UTF-8 is replaced with U+FFFD.
    """
    encoder = TrieEncoder(vocabulary)
    char_classes = character_classes()

    def tokenize(texts: TextBlock) -> list[pa.Array]:
        return [encoder.encode_texts(texts, char_classes)]

    text = F.make_valid_utf8(text_col)
    return with_computed_columns(
        docs, text, tokenize, "token_ids array<int>", _ENCODING_BLOCK_BYTES
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to text, including special tokens. A null array returns null.

    Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocab_bytes = F.lit(b"".join(vocabulary.tokens))
    offsets = long_array(accumulate(map(len, vocabulary.tokens), initial=0))

    def decode_token(starts: Column, token_id: Column) -> Column:
        start = F.get(starts, token_id)
        end = F.get(starts, F.try_add(token_id, F.lit(1)))
        return F.substring(vocab_bytes, start + 1, end - start).cast("string")

    tokens = let(
        offsets,
        lambda starts: F.transform(token_ids, lambda x: decode_token(starts, x)),
    )
    return F.make_valid_utf8(F.array_join(tokens, ""))


class TrieEncoder:
    """Trie-based BPE encoder for text blocks. Caches are discarded after each block."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.specials = vocabulary.specials
        self.lengths = [len(token) for token in vocabulary.tokens]
        self.pair_ranks = {
            merge[:2]: rank for rank, merge in enumerate(vocabulary.merges)
        }
        # Map each reachable token to the (rank, left, right) of its merge; single bytes have rank -1.
        self.origins = {
            i: (-1, i, i) for i, length in enumerate(self.lengths) if length == 1
        }
        for rank, (left, right, result) in enumerate(vocabulary.merges):
            if {left, right} <= self.origins.keys() and self._stay_apart(
                left, right, rank
            ):
                self.origins[result] = (rank, left, right)
        self.ids = {vocabulary.tokens[token_id]: token_id for token_id in self.origins}
        self.prefixes = {
            token[:end] for token in self.ids for end in range(len(token) + 1)
        }

    def encode_texts(self, texts: TextBlock, char_classes: np.ndarray) -> pa.ListArray:
        """Return the token IDs of each text, using the lookup table from ``character_classes``."""
        words, word_indices, text_offsets = _dictionary_encode_words(
            texts, char_classes, self.specials
        )
        pa.default_memory_pool().release_unused()
        encoded = self._encode_sorted(words).take(word_indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def _encode_sorted(self, words: pa.Array) -> pa.ListArray:
        advance = cache(self._advance)
        is_valid_pair = cache(self._stay_apart)
        chunks = []
        for start in range(0, len(words), _SUBTRIE_WORDS):
            subtrie_words = words[start : start + _SUBTRIE_WORDS].to_pylist()
            encodings = dict(
                self._walk(_build_trie(subtrie_words), advance, is_valid_pair)
            )
            encodings.update(
                (text, [token_id]) for text, token_id in self.specials.items()
            )
            chunks.append(
                pa.array(
                    [encodings[word] for word in subtrie_words], pa.list_(pa.int32())
                )
            )
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _walk(
        self, trie: dict, advance, is_valid_pair
    ) -> Iterator[tuple[bytes, list[int]]]:
        """Traverse the trie depth-first, yielding each word with its token IDs.

        ``last_tokens[n]`` is the last token in the encoding of the current path's first n bytes.
        """
        last_tokens = {}
        stack = [(byte, node, b"", 0) for byte, node in trie.items()]
        while stack:
            byte, node, suffix, depth = stack.pop()
            if byte == _WORD_END:
                yield node, self._unwind(last_tokens, depth)
                continue
            suffix, candidates = advance(suffix, byte)
            depth += 1
            for length, token_id in candidates:
                if length == depth or is_valid_pair(
                    last_tokens[depth - length], token_id
                ):
                    last_tokens[depth] = token_id
                    break
            for byte, child in node.items():
                stack.append((byte, child, suffix, depth))

    def _unwind(self, last_tokens: dict[int, int], depth: int) -> list[int]:
        token_ids = []
        while depth:
            token_ids.append(last_tokens[depth])
            depth -= self.lengths[token_ids[-1]]
        return token_ids[::-1]

    def _advance(self, suffix: bytes, byte: int) -> tuple[bytes, list[tuple[int, int]]]:
        """Consume one byte and return the new matcher state and candidate tokens.

        The state is the longest suffix that is a prefix of some token. Candidates are the
        ``(length, token_id)`` pairs of tokens ending at this byte, longest first.
        """
        suffix += bytes([byte])
        while suffix not in self.prefixes:
            suffix = suffix[1:]
        suffixes = (suffix[start:] for start in range(len(suffix)))
        return suffix, [(len(s), self.ids[s]) for s in suffixes if s in self.ids]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Merges are undone in reverse order, and each pair exposed at the boundary must have lower
        priority than the merge just undone. On equal rank, the leftmost merge applies first.
        """
        while self.pair_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self.origins[left]
            right_rank, right_start, _ = self.origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False


def _dictionary_encode_words(
    texts: TextBlock, char_classes: np.ndarray, specials: Iterable[bytes]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct words, each word's dictionary index, and per-text word offsets."""
    chunks, text_offsets, n_words = [], [], 0
    for block in texts.split(BLOCK_BYTES):
        words = split_words(block, char_classes, specials)
        chunks.append(words.to_arrow().dictionary_encode())
        text_offsets.append(
            n_words + np.searchsorted(words.offsets, block.offsets[:-1])
        )
        n_words += len(words)
    encoded = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
    word_indices = np.argsort(sort_order).astype(np.int32)[encoded.indices.to_numpy()]
    return (
        encoded.dictionary.take(sort_order),
        word_indices,
        np.concatenate([*text_offsets, [n_words]]),
    )


def _build_trie(words: list[bytes]) -> dict:
    root = {}
    for word in words:
        node = root
        for byte in word:
            node = node.get(byte) or node.setdefault(byte, {})
        node[_WORD_END] = word
    return root


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            added[option] for added in spec["added_tokens"] for option in token_options
        )
    )
