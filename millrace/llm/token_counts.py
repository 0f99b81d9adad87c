"""Exact token counts for texts of any length, using overlapping chunks.

An encoding uses about 100 times the memory of its text, so long texts are encoded in overlapping
chunks. The pre-tokenizer splits its input into words from left to right, and tokens never cross
word boundaries. The left chunk is aligned with the full text, so its word starts are correct
except within a short guard margin at its truncated end. If the right chunk shares one of those
word starts, it is aligned from that point on and the two chunks are spliced there. Otherwise, the
overlap is widened until they share a word start or the text ends.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy
import pyarrow
import pyarrow.compute
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from millrace.llm.batches import (
    BoundedCache,
    iter_bounded_slices,
    dictionary_encode_parts,
    concat_bytes,
    lengths_to_offsets,
    sanitize_utf8,
    map_text_batches,
)

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Maximum lookahead of the pre-tokenizer regex, e.g. for "'ll" or whitespace before a word.
_LOOKAHEAD_CHARS = 4
_BYTES_PER_CALL = 1 << 17
# The character that represents a space in a byte-level vocabulary.
_SPACE = "Ġ"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, using a ``tokenizers`` JSON file.

    No truncation, padding or special tokens are applied, but a special token's string in the text
    counts as that token. The file is read on the driver and shipped with the tasks, so executors
    need no local copy. Rows are counted independently, and null or empty texts have zero tokens.
    An existing ``n_tokens`` column is replaced, and empty input produces empty output.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    guard_chars = max(map(len, added_tokens), default=0) + _LOOKAHEAD_CHARS
    counter = _TokenCounter(
        tokenizer_json,
        chunk_chars,
        overlap_chars,
        guard_chars,
        _uses_simple_pretokenizer(config),
    )
    return map_text_batches(
        documents, sanitize_utf8(text_column), counter.count, "n_tokens bigint"
    )


def _uses_simple_pretokenizer(config: dict) -> bool:
    """Return whether the byte-level regex alone determines how letters and spaces are split.

    If so, any space after a visible character is a word boundary, and a run of ASCII letters forms
    a single word with its leading space.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["rstrip"] for token in added_tokens
        )
        and not any(token["content"].isalpha() for token in added_tokens)
    )


class _Chunk(NamedTuple):
    start: int
    end: int
    encoding: Encoding

    def word_starts(
        self, min_offset: int, max_offset: int
    ) -> dict[tuple[int, int], int]:
        """Map span to token index for tokens that start a word in the inclusive offset range."""
        index_by_span, previous_word_id = {}, None
        tokens = zip(self.encoding.word_ids, self.encoding.offsets, strict=True)
        for index, (word_id, (start, end)) in enumerate(tokens):
            if self.start + start > max_offset:
                break
            if word_id != previous_word_id and self.start + start >= min_offset:
                index_by_span.setdefault((self.start + start, self.start + end), index)
            previous_word_id = word_id
        return index_by_span


@dataclass(frozen=True)
class _TokenCounter:
    definition: str
    chunk_chars: int
    overlap_chars: int
    guard_chars: int
    has_plain_words: bool

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> BoundedCache:
        return BoundedCache(pyarrow.int64())

    def count(self, texts: pyarrow.Array) -> list[numpy.ndarray]:
        is_long = pyarrow.compute.utf8_length(texts).to_numpy() > self.chunk_chars
        counts = numpy.zeros(len(texts), numpy.int64)
        counts[is_long] = [
            self._count_spliced(text) for text in texts.filter(is_long).to_pylist()
        ]
        counts[~is_long] = self._count_single_chunks(texts.filter(~is_long))
        return [counts]

    def _count_single_chunks(self, texts: pyarrow.Array) -> numpy.ndarray:
        """Count tokens in short texts, caching per-word counts if the tokenizer allows it."""
        if not self.has_plain_words:
            return self._lengths(texts)
        content, offsets = concat_bytes(texts)
        follows_visible = (content[:-1] > 0x20) & (content[:-1] < 0x7F)
        word_boundaries = numpy.flatnonzero(follows_visible & (content[1:] == 0x20)) + 1
        words = dictionary_encode_parts(content, offsets, word_boundaries)
        counts = self._memo.get(words.distinct, self._count_words).to_numpy()
        return numpy.diff(lengths_to_offsets(counts[words.uses])[words.offsets])

    def _count_words(self, words: pyarrow.Array) -> pyarrow.Array:
        """Count tokens per word, passing known single words directly to the model for speed."""
        is_simple = pyarrow.compute.match_substring_regex(words, "^ [A-Za-z]+$")
        is_simple = is_simple.to_numpy(zero_copy_only=False)
        simple_words = pyarrow.compute.replace_substring(
            words.filter(is_simple), " ", _SPACE
        )
        counts = numpy.zeros(len(words), numpy.int64)
        counts[is_simple] = [
            *map(len, map(self._tokenizer.model.tokenize, simple_words.to_pylist()))
        ]
        counts[~is_simple] = self._lengths(words.filter(~is_simple))
        return pyarrow.array(counts)

    def _lengths(self, texts: pyarrow.Array) -> numpy.ndarray:
        encode = self._tokenizer.encode_batch_fast
        lengths = (
            len(encoding)
            for batch in iter_bounded_slices(texts, _BYTES_PER_CALL)
            for encoding in encode(batch.to_pylist(), add_special_tokens=False)
        )
        return numpy.fromiter(lengths, numpy.int64, len(texts))

    def _count_spliced(self, text: str) -> int:
        def encode_chunk(start: int, end: int) -> _Chunk:
            encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
            return _Chunk(start, end, encoding)

        boundary = self.chunk_chars
        overlap = self.overlap_chars
        left = encode_chunk(0, boundary + overlap)
        # Converts a token index in the left chunk to its index in the full text.
        token_offset = 0
        while left.end < len(text):
            next_boundary = max(boundary + self.chunk_chars, left.end)
            right = encode_chunk(boundary, next_boundary + self.overlap_chars)
            safe_range = boundary + self.guard_chars, left.end - self.guard_chars
            left_starts = left.word_starts(*safe_range)
            right_starts = right.word_starts(*safe_range)
            if common_spans := left_starts.keys() & right_starts.keys():
                token_offset += (
                    left_starts[min(common_spans)] - right_starts[min(common_spans)]
                )
                left = right
                boundary = next_boundary
                overlap = self.overlap_chars
            else:
                overlap *= 4
                left = encode_chunk(left.start, boundary + overlap)
        return token_offset + len(left.encoding)
