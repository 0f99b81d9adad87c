"""Word shingle sets, MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from fractions import Fraction
from typing import TypeVar

import numpy
import pyarrow
import xxhash
from pyspark.sql import Column

from millrace.llm.batches import splitmix64

Count = TypeVar("Count", int, numpy.ndarray, Column)

_SHINGLE_BATCH_SIZE = 2048
_COLUMN_BATCH_SIZE = 4096
# 64-bit and 32-bit golden ratio constants, commonly used as odd hash multipliers.
_GOLDEN_64 = 0x9E3779B97F4A7C15
_GOLDEN_32 = 0x9E3779B9


def word_hashes(text: bytes) -> numpy.ndarray:
    """Split on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return numpy.fromiter(
        map(xxhash.xxh3_64_intdigest, words), numpy.uint64, len(words)
    )


def shingle_set(text: bytes, width: int) -> numpy.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles, lowercasing A-Z.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = word_hashes(text.lower())
    width = max(1, min(width, len(words)))
    count = len(words) - width + 1
    shingles = words[:count]
    for offset in range(1, width):
        shingles = shingles * _GOLDEN_64 + words[offset : offset + count]
    shingles = numpy.sort(splitmix64(shingles))
    return numpy.concatenate(
        [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
    )


def deserialize_shingle_sets(
    blobs: pyarrow.Array | pyarrow.ChunkedArray,
) -> list[numpy.ndarray]:
    """Deserialize shingle sets from their raw bytes."""
    return [numpy.frombuffer(blob, numpy.uint64) for blob in blobs.to_pylist()]


def permutations(count: int) -> numpy.ndarray:
    """Return ``count`` odd multipliers, each defining a permutation of the 32-bit hash space."""
    return splitmix64(numpy.arange(1, count + 1)).astype(numpy.uint32) | 1


def signature(shingles: numpy.ndarray, perms: numpy.ndarray) -> numpy.ndarray:
    """Compute the MinHash signature: a one-byte hash of the minimum under each permutation."""
    hashes = shingles.astype(numpy.uint32)[:, None]
    minima = numpy.full(len(perms), 0xFFFFFFFF, numpy.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        minima = numpy.minimum(
            minima, (hashes[start : start + _SHINGLE_BATCH_SIZE] * perms).min(0)
        )
    return (minima * _GOLDEN_32 >> 24).astype(numpy.uint8)


def is_similar(intersection: Count, size_sum: Count, threshold: Fraction) -> Count:
    """Check if two sets meet a Jaccard threshold, given their intersection and summed sizes."""
    return (
        intersection * threshold.denominator
        >= (size_sum - intersection) * threshold.numerator
    )


def overlap(left: numpy.ndarray, right: numpy.ndarray) -> int:
    """Return the intersection size of two shingle sets."""
    merged = numpy.sort(numpy.concatenate([left, right]), kind="stable")
    return numpy.count_nonzero(merged[1:] == merged[:-1])


def count_overlaps(
    sets: list[numpy.ndarray], n_left: int, groups: numpy.ndarray
) -> numpy.ndarray:
    """Return the pairwise intersection sizes between the first ``n_left`` sets and the rest.

    Only shingles that occur in multiple ``groups`` are counted. This is exact for sets in
    different groups, and reduces the work to a product of two narrow matrices.
    """
    shingles = numpy.concatenate(sets)
    order = numpy.argsort(shingles)
    shingles = shingles[order]
    set_ids = numpy.arange(len(sets)).repeat([*map(len, sets)])[order]
    spans_groups = (shingles[1:] == shingles[:-1]) & (
        groups[set_ids[1:]] != groups[set_ids[:-1]]
    )
    shared = numpy.unique(shingles[1:][spans_groups])
    is_shared = numpy.isin(shingles, shared)
    columns = numpy.searchsorted(shared, shingles[is_shared])
    set_ids = set_ids[is_shared]

    counts = numpy.zeros((n_left, len(sets) - n_left), numpy.int64)
    for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
        end = min(start + _COLUMN_BATCH_SIZE, len(shared))
        batch = slice(*numpy.searchsorted(columns, [start, end]))
        membership = numpy.zeros((len(sets), end - start), numpy.float32)
        membership[set_ids[batch], columns[batch] - start] = 1
        counts += (membership[:n_left] @ membership[n_left:].T).astype(numpy.int64)
    return counts
