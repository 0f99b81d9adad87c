"""Utilities for processing text on executors in size-bounded Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy
import pyarrow
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
MEMO_BYTES = 8 << 20


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def sanitize_utf8(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def text_bytes(column: str) -> Column:
    """Return the raw bytes of a string column, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def map_text_batches(
    rows: DataFrame,
    text: Column,
    batch_fn: Callable[[pyarrow.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    ``batch_fn`` receives a slice of ``text``, which must be non-null, and returns one array per
    output column. All other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pyarrow.Array]) -> Iterator[pyarrow.Array]:
        for batch in batches:
            for texts in iter_bounded_slices(batch, SLICE_BYTES):
                outputs = zip(batch_fn(texts), fields, strict=True)
                arrays = [
                    pyarrow.array(values, field.type) for values, field in outputs
                ]
                yield pyarrow.StructArray.from_arrays(arrays, fields=fields)
            _release_memory()

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter.
    batch_udf = arrow_udf(process_batches, output_schema).asNondeterministic()
    temp_col = temp_column_name()
    output_cols = {name: col(temp_col)[name] for name in output_schema.names}
    return (
        rows.withColumn(temp_col, batch_udf(text))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _release_memory() -> None:
    """Release unused Arrow pool memory so reused workers don't retain it in later stages."""
    pyarrow.default_memory_pool().release_unused()
    pyarrow.system_memory_pool().release_unused()


def iter_bounded_slices(
    texts: pyarrow.Array, slice_bytes: int
) -> Iterator[pyarrow.Array]:
    """Yield slices of whole texts, each at most ``slice_bytes`` excluding its last text."""
    offsets = lengths_to_offsets(pyarrow.compute.binary_length(texts).to_numpy())
    _, starts = numpy.unique(offsets[:-1] // slice_bytes, return_index=True)
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end]


def lengths_to_offsets(lengths: Sequence[int]) -> numpy.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return numpy.concatenate([[0], numpy.cumsum(lengths, dtype=numpy.int64)])


def expand_ranges(starts: numpy.ndarray, lengths: numpy.ndarray) -> numpy.ndarray:
    """Expand the given ranges into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + numpy.arange(offsets[-1])


def concat_bytes(texts: pyarrow.Array) -> tuple[numpy.ndarray, numpy.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    offsets = lengths_to_offsets(pyarrow.compute.binary_length(texts).to_numpy())
    content = pyarrow.concat_arrays([texts]).buffers()[2]
    return numpy.frombuffer(content or b"", numpy.uint8, offsets[-1]), offsets


def split_bytes(content: numpy.ndarray, offsets: numpy.ndarray) -> pyarrow.BinaryArray:
    """Split ``content`` at ``offsets`` without copying it. Inverse of :func:`concat_bytes`."""
    buffers = [
        None,
        pyarrow.py_buffer(offsets.astype(numpy.int32)),
        pyarrow.py_buffer(content),
    ]
    return pyarrow.Array.from_buffers(pyarrow.binary(), len(offsets) - 1, buffers)


def concat_code_points(texts: pyarrow.Array) -> tuple[numpy.ndarray, numpy.ndarray]:
    """Return the concatenated code points of all texts, each NUL-terminated, and their offsets."""
    encoded = "\0".join([*texts.to_pylist(), ""]).encode("utf-32-le")
    lengths = pyarrow.compute.utf8_length(texts).to_numpy()
    return numpy.frombuffer(encoded, "<u4"), lengths_to_offsets(lengths + 1)


class DictionaryEncodedParts(NamedTuple):
    """Dictionary-encoded text parts: text ``i`` is ``distinct[uses[offsets[i]:offsets[i + 1]]]``."""

    distinct: pyarrow.StringArray
    uses: numpy.ndarray
    offsets: numpy.ndarray


def dictionary_encode_parts(
    content: numpy.ndarray, offsets: numpy.ndarray, split_points: numpy.ndarray
) -> DictionaryEncodedParts:
    """Split concatenated texts at the byte offsets ``split_points`` and dictionary-encode them.

    This lets callers process each distinct part only once.
    """
    is_start = numpy.zeros(len(content) + 1, bool)
    is_start[split_points] = is_start[offsets] = True
    starts = numpy.flatnonzero(is_start)
    parts = split_bytes(content, starts).dictionary_encode()
    dictionary = parts.dictionary.cast(pyarrow.string())
    return DictionaryEncodedParts(
        dictionary, parts.indices.to_numpy(), numpy.searchsorted(starts, offsets)
    )


class BoundedCache:
    """Cache of a function's results for the first ``MEMO_BYTES`` of words seen by a task."""

    def __init__(self, kind: pyarrow.DataType) -> None:
        self._words = pyarrow.array([], pyarrow.string())
        self._results = pyarrow.array([], kind)

    def get(
        self,
        words: pyarrow.StringArray,
        compute_fn: Callable[[pyarrow.Array], pyarrow.Array],
    ) -> pyarrow.Array:
        """Return results for the distinct ``words``, calling ``compute_fn`` only on cache misses."""
        matches = pyarrow.compute.index_in(self._words, words).fill_null(-1).to_numpy()
        indices = numpy.full(len(words), -1)
        indices[matches[matches >= 0]] = numpy.flatnonzero(matches >= 0)
        results = self._results
        misses = words.filter(indices < 0)
        if len(misses):
            indices[indices < 0] = len(results) + numpy.arange(len(misses))
            results = pyarrow.concat_arrays([results, compute_fn(misses)])
            if self._words.nbytes + misses.nbytes <= MEMO_BYTES:
                self._words, self._results = (
                    pyarrow.concat_arrays([self._words, misses]),
                    results,
                )
        return results.take(indices)


def splitmix64(values: numpy.ndarray) -> numpy.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    values = values.astype(numpy.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
