"""Batch SentencePiece encoding and decoding, producing the same ids as the reference library.

Pieces never cross word boundaries, so each batch concatenates and indexes only the words that its
task has not already cached. The ``sentencepiece`` package is used only for text normalization.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy
import pyarrow
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from millrace.llm.batches import (
    SLICE_BYTES,
    BoundedCache,
    DictionaryEncodedParts,
    iter_bounded_slices,
    dictionary_encode_parts,
    concat_bytes,
    concat_code_points,
    lengths_to_offsets,
    sanitize_utf8,
    map_text_batches,
)
from millrace.llm.piece_lattice import Lattice
from millrace.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE, UNKNOWN, PieceModel

# Bytes of text per suffix array. The lattice needs roughly 150 times as much memory.
_INDEXED_BYTES = 1 << 18


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    verify: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``piece_ids`` (the full text encoded without BOS or EOS tokens) and ``n_pieces``.

    If ``verify`` is set, the ids are decoded in the same pass and ``round_trip`` indicates whether
    the result matches the text. It is false where encoding is lossy, as for a literal "▁".
    Null or empty texts produce no pieces, and each row is encoded independently. Existing columns
    with the same names are overwritten, and empty input returns an empty result.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_batch(texts: pyarrow.Array) -> list[pyarrow.Array]:
        ids = encoder.encode(texts)
        round_trip_columns = (
            [pyarrow.compute.equal(decoder.decode(ids), texts)] if verify else []
        )
        return [ids, ids.value_lengths(), *round_trip_columns]

    schema = "piece_ids array<int>, n_pieces bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return map_text_batches(documents, sanitize_utf8(text_column), encode_batch, schema)


def decode_pieces(
    encoded: DataFrame,
    model: PieceModel,
    ids_column: str = "piece_ids",
    output_column: str = "text",
) -> DataFrame:
    """Decode each id array into ``output_column``, overwriting that column if it exists.

    Null arrays and control pieces decode to an empty string. Null or out-of-vocabulary ids decode
    as the unknown piece, and each invalid UTF-8 byte as U+FFFD. Empty input returns an empty
    result.
    """
    decoder = Decoder(model)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pyarrow.Array]) -> Iterator[pyarrow.Array]:
        return map(decoder.decode, batches)

    ids = coalesce(col(ids_column).cast("array<bigint>"), array())
    return encoded.withColumn(output_column, decode_batches(ids))


class Encoder:
    """Encodes Arrow text arrays as lists of piece ids."""

    def __init__(self, model: PieceModel) -> None:
        self._model_file = model.content
        self._lattice = Lattice(model)
        sorted_byte_ids = sorted(model.ids_of(BYTE), key=model.pieces.__getitem__)
        self._byte_ids = numpy.array(sorted_byte_ids, numpy.int32)

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model_file)

    @cached_property
    def _memo(self) -> BoundedCache:
        return BoundedCache(pyarrow.list_(pyarrow.int32()))

    def encode(self, texts: pyarrow.Array) -> pyarrow.ListArray:
        """Return the piece ids for each text."""
        words = self._words(texts)
        encoded_words = self._memo.get(words.distinct, self._encode_words).take(
            words.uses
        )
        return pyarrow.ListArray.from_arrays(
            encoded_words.offsets.take(words.offsets), encoded_words.values
        )

    def _words(self, texts: pyarrow.Array) -> DictionaryEncodedParts:
        """Normalize texts, split before each run of spaces and dictionary-encode the words."""
        normalize = self._normalizer.normalize
        normalized = [
            normalize(text.as_py()).replace(SPACE, " ").encode() for text in texts
        ]
        content, offsets = concat_bytes(pyarrow.array(normalized, pyarrow.binary()))
        is_space = content == 0x20
        return dictionary_encode_parts(
            content, offsets, numpy.flatnonzero(is_space[1:] > is_space[:-1]) + 1
        )

    def _encode_words(self, words: pyarrow.Array) -> pyarrow.ListArray:
        blocks = iter_bounded_slices(words, _INDEXED_BYTES)
        return pyarrow.concat_arrays([*map(self._encode_block, blocks)])

    def _encode_block(self, words: pyarrow.Array) -> pyarrow.ListArray:
        code_points, offsets = concat_code_points(words)
        code_points = numpy.where(code_points == 0x20, ord(SPACE), code_points)
        piece_ids, starts = self._lattice.best_path(code_points)
        word_offsets = numpy.searchsorted(starts, offsets)

        # Word separators emit no id. Unknown characters use byte fallback (one id per UTF-8 byte).
        # If the model has no byte pieces, consecutive unknown characters collapse into one id.
        counts = numpy.ones(len(piece_ids), numpy.int64)
        counts[word_offsets[1:] - 1] = 0
        is_unknown = (piece_ids == self._lattice.unknown) & (counts > 0)
        unknown_chars = code_points[starts[is_unknown]]
        if len(self._byte_ids):
            counts[is_unknown] = numpy.searchsorted(
                [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
            )
            utf8_bytes = (
                unknown_chars.astype("<u4").tobytes().decode("utf-32-le").encode()
            )
            output_ids = piece_ids.repeat(counts)
            output_ids[is_unknown.repeat(counts)] = self._byte_ids[
                numpy.frombuffer(utf8_bytes, numpy.uint8)
            ]
        else:
            counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            output_ids = piece_ids.repeat(counts)
        return pyarrow.ListArray.from_arrays(
            lengths_to_offsets(counts)[word_offsets], output_ids
        )


class Decoder:
    """Decodes Arrow lists of piece ids into text."""

    def __init__(self, model: PieceModel) -> None:
        surfaces, initial_surfaces = [], []
        for piece, kind in zip(model.pieces, model.kinds, strict=True):
            if kind == BYTE:
                surface = bytes([int(piece[1:-1], 16)])
            else:
                surface_text = {UNKNOWN: model.unknown_surface, CONTROL: ""}.get(
                    kind, piece
                )
                surface = surface_text.replace(SPACE, " ").encode()
            surfaces.append(surface)
            strip_leading_space = kind == NORMAL and model.drops_leading_space
            initial_surfaces.append(
                surface.removeprefix(b" ") if strip_leading_space else surface
            )
        # Lookup table of all mid-text surface forms, followed by their start-of-text variants.
        self._surfaces = pyarrow.array(surfaces + initial_surfaces, pyarrow.binary())
        self._is_visible = numpy.array(model.kinds) != CONTROL
        [self._unknown] = model.ids_of(UNKNOWN)

    def decode(self, encoded: pyarrow.ListArray) -> pyarrow.StringArray:
        """Return the decoded text for each list of ids."""
        offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())
        _, slice_starts = numpy.unique(
            offsets[:-1] // (SLICE_BYTES // 4), return_index=True
        )
        slice_bounds = zip(slice_starts, [*slice_starts[1:], len(encoded)], strict=True)
        return pyarrow.concat_arrays(
            [self._decode_run(encoded[start:end]) for start, end in slice_bounds]
        )

    def _decode_run(self, encoded: pyarrow.ListArray) -> pyarrow.StringArray:
        vocab_size = len(self._is_visible)
        offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())
        ids = encoded.flatten().fill_null(self._unknown).to_numpy()
        ids = numpy.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        visible_positions = numpy.append(
            numpy.flatnonzero(self._is_visible[ids]), len(ids)
        )
        first_visible = visible_positions[
            numpy.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        surfaces = pyarrow.ListArray.from_arrays(offsets, self._surfaces.take(ids))
        joined = pyarrow.compute.binary_join(surfaces, b"")
        return pyarrow.array(
            map(_decode_utf8_lenient, joined.to_pylist()), pyarrow.string()
        )


def _decode_utf8_lenient(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        escaped = content.decode(errors="surrogateescape")
        return escaped.translate(dict.fromkeys(range(0xDC80, 0xDD00), "�"))
