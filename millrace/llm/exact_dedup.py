"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The fingerprint of the bytes ``s`` is their length and ``sum(s[i] * base**i) % prime`` for two
primes. A chunk starting at ``offset`` contributes its own hash times ``base**offset``, so the
chunks of a large document can be hashed by different tasks and summed in any order.

Rows are grouped by fingerprint only. Texts with equal fingerprints are then compared as a stream of
chunks, two at a time per task, so a hash collision can never merge different texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy
import pyarrow
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    equal_null,
    lit,
    struct,
    xxhash64,
)

from millrace.llm.batches import split_bytes, concat_bytes, expand_ranges, text_bytes
from millrace.llm.frames import (
    Store,
    intermediate_tables,
    join_by_key,
    persist_result,
    apply_dedup_decisions,
)


@dataclass(frozen=True)
class PolynomialHash:
    """A polynomial hash defined by a chunk size and a base for each of two primes below 2**31."""

    chunk_bytes: int = 1 << 16
    primes: tuple[int, int] = (2_147_483_647, 2_147_483_629)
    bases: tuple[int, int] = (742_938_285, 1_583_458_089)

    def __post_init__(self) -> None:
        if not 0 < self.chunk_bytes <= 1 << 24:
            raise ValueError(
                "a chunk takes from 1 byte to 16 MiB, beyond which its sum overflows"
            )

    def terms(self, chunk: bytes, offset: int) -> list[int]:
        """Return the fingerprint contribution of a chunk starting at ``offset``, for each prime."""
        sums = self._powers[:, : len(chunk)] @ numpy.frombuffer(chunk, numpy.uint8)
        per_prime = zip(sums.tolist(), self.bases, self.primes, strict=True)
        return [
            total * pow(base, offset, prime) % prime for total, base, prime in per_prime
        ]

    @cached_property
    def _powers(self) -> numpy.ndarray:
        bases, primes = numpy.array([self.bases, self.primes])[:, :, None]
        powers = numpy.ones_like(bases)
        while powers.shape[1] < self.chunk_bytes:
            powers = numpy.hstack(
                [powers, powers * (powers[:, -1:] * bases % primes) % primes]
            )
        return powers


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    polynomial: PolynomialHash | None = None,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows with byte-identical text form a group, and the largest id in each group is kept. Null text
    is treated as empty, and a null id sorts below all others. Repeated rows all count toward the
    group size and get the same ``kept`` value. The new columns overwrite any with the same name,
    and empty input returns an empty result.
    """
    groups = _find_duplicate_groups(
        documents, id_column, text_column, polynomial or PolynomialHash()
    )
    joined = join_by_key(
        documents, _row_key(id_column, text_column), groups.drop("copies")
    )
    keep_id = coalesce("keep_id", id_column)
    return joined.withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("group_size", lit(1)),
            "kept": equal_null(id_column, keep_id),
        }
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    polynomial: PolynomialHash | None = None,
) -> DataFrame:
    """Keep one full row per :func:`find_exact_duplicates` group, even if that row is repeated."""
    groups = _find_duplicate_groups(
        documents, id_column, text_column, polynomial or PolynomialHash()
    )
    decisions = groups.withColumn("kept", equal_null("key.id", "keep_id"))
    duplicates = decisions.filter(~col("kept") | (col("copies") > 1))
    return apply_dedup_decisions(
        documents, _row_key(id_column, text_column), duplicates
    )


def compute_fingerprints(texts: DataFrame, polynomial: PolynomialHash) -> DataFrame:
    """Return the binary ``text``'s ``fingerprint`` and the row count (``copies``) per ``key``.

    Single-chunk texts are hashed map-side. Only longer texts are shuffled, as chunks.
    """

    def hash_chunks(chunks: pyarrow.Array, offsets: pyarrow.Array) -> pyarrow.Array:
        pairs = zip(chunks.to_pylist(), offsets.to_pylist(), strict=True)
        terms = [
            None if chunk is None else polynomial.terms(chunk, offset)
            for chunk, offset in pairs
        ]
        return pyarrow.array(terms, pyarrow.list_(pyarrow.int64()))

    def hash_single_chunk_texts(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in _split_into_chunks(batches, polynomial.chunk_bytes):
            is_single_chunk = pyarrow.compute.less_equal(
                batch["length"], polynomial.chunk_bytes
            )
            single_chunks = pyarrow.compute.if_else(
                is_single_chunk, batch["chunk"], None
            )
            deferred_chunks = pyarrow.compute.if_else(
                is_single_chunk, None, batch["chunk"]
            )
            batch = batch.drop_columns(["chunk"]).append_column(
                "chunk", deferred_chunks
            )
            yield batch.append_column(
                "terms", hash_chunks(single_chunks, batch["offset"])
            )

    chunks = texts.mapInArrow(
        hash_single_chunk_texts, f"{_chunk_schema(texts)}, terms array<bigint>"
    )
    distinct_chunks = chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))
    deferred_terms = arrow_udf(hash_chunks, "array<bigint>")("chunk", "offset")
    sums = [
        (F.sum(col("terms")[i]) % prime).alias(f"sum_{i}")
        for i, prime in enumerate(polynomial.primes)
    ]
    return (
        distinct_chunks.withColumn("terms", coalesce("terms", deferred_terms))
        .groupBy("key", "copies", "length")
        .agg(struct("length", *sums).alias("fingerprint"))
        .drop("length")
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a deterministic key that distinguishes rows even when ids are null or reused."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("tag"))


def _find_duplicate_groups(
    documents: DataFrame, id_column: str, text_column: str, polynomial: PolynomialHash
) -> DataFrame:
    """Return ``key``, ``copies``, ``keep_id`` and ``group_size`` for rows that have duplicates."""
    texts = documents.select(_row_key(id_column, text_column), text_bytes(text_column))
    texts = texts.toDF("key", "text")
    with intermediate_tables(documents.sparkSession) as store:
        fingerprints = store(compute_fingerprints(texts, polynomial))
        members = store(_join_duplicate_group_stats(fingerprints, "fingerprint", store))
        candidates = join_by_key(texts, col("key"), members, "inner")
        collisions = store(_find_hash_collisions(candidates, polynomial.chunk_bytes))
        if not collisions.isEmpty():
            colliding = join_by_key(candidates, col("fingerprint"), collisions, "semi")
            regrouped = _join_duplicate_group_stats(
                store(colliding.select("key", "copies", "text")), "text", store
            )
            verified = join_by_key(members, col("fingerprint"), collisions, "anti")
            members = verified.unionByName(regrouped, allowMissingColumns=True)
        return persist_result(members.select("key", "copies", "keep_id", "group_size"))


def _join_duplicate_group_stats(
    rows: DataFrame, group_column: str, store: Store
) -> DataFrame:
    aggs = F.max("key.id").alias("keep_id"), F.sum("copies").alias("group_size")
    return rows.join(
        store(rows.groupBy(group_column).agg(*aggs).filter(col("group_size") > 1)),
        group_column,
    )


def _find_hash_collisions(candidates: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the fingerprints, as ``key``, shared by texts that differ in at least one chunk.

    All chunks at an offset are equal if their minimum equals their maximum. Partial aggregation
    reduces each task's chunks to those two before the shuffle, regardless of group size.
    """
    texts = candidates.select(col("fingerprint").alias("key"), "text")
    chunks = texts.mapInArrow(
        lambda batches: _split_into_chunks(batches, chunk_bytes), _chunk_schema(texts)
    )
    has_mismatch = (F.min("chunk") != F.max("chunk")).alias("differ")
    return (
        chunks.groupBy("key", "offset")
        .agg(has_mismatch)
        .filter("differ")
        .select("key")
        .distinct()
    )


def _chunk_schema(texts: DataFrame) -> str:
    key_type = texts.schema["key"].dataType.simpleString()
    return f"key {key_type}, length bigint, offset bigint, chunk binary"


def _split_into_chunks(
    batches: Iterator[pyarrow.RecordBatch], chunk_bytes: int
) -> Iterator[pyarrow.RecordBatch]:
    """Split each ``text`` into one row per chunk. An empty text produces one empty chunk."""
    for batch in batches:
        content, starts = concat_bytes(batch["text"])
        lengths = numpy.diff(starts)
        chunk_counts = numpy.maximum(1, -(-lengths // chunk_bytes))
        row_idx = numpy.arange(len(batch)).repeat(chunk_counts)
        offsets = (
            expand_ranges(numpy.zeros_like(chunk_counts), chunk_counts) * chunk_bytes
        )
        chunks = split_bytes(
            content, numpy.append(starts[row_idx] + offsets, len(content))
        )
        columns = [batch["key"].take(row_idx), lengths[row_idx], offsets, chunks]
        yield pyarrow.record_batch(columns, ["key", "length", "offset", "chunk"])
