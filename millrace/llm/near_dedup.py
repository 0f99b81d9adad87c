"""Near-duplicate detection by Jaccard similarity of word shingles, using a MinHash LSH forest.

1. Deduplicate documents with identical shingle sets before any pairwise comparison.
2. Generate candidate pairs with the LSH forest and prefilter them by estimated similarity.
3. Verify a few candidates per document against the full shingle sets. This recovers most of the
   connectivity, since such a sample leaves few inter-component edges (Holm, King, Thorup, Zamir
   and Zwick, "Random k-out subgraph leaves only O(n/k) inter-component edges", 2019).
4. Verify the remaining cross-component candidates, and run an exact search in hot buckets that
   were too large for all-pairs comparison (see :mod:`millrace.llm.crowds`).

A plausible candidate pair is skipped only if its documents are already connected, so the cost of
a near-duplicate cluster is linear in its size.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pyarrow
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    isnotnull,
    least,
    max_by,
    when,
    xxhash64,
)

from millrace.llm import lsh_forest
from millrace.llm.batches import concat_bytes, text_bytes, map_text_batches
from millrace.llm.components import connected_components, with_component
from millrace.llm.crowds import find_links_in_hot_buckets
from millrace.llm.frames import (
    Store,
    broadcast_if_small,
    intermediate_tables,
    persist_result,
    apply_dedup_decisions,
)
from millrace.llm.minhash import (
    is_similar,
    overlap,
    permutations,
    shingle_set,
    deserialize_shingle_sets,
    signature,
)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MISS_PROBABILITY = 1e-4


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    miss_chance: float = MISS_PROBABILITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity``.
    Each connected component is identified by its minimum id, and that document is kept. Every link
    is verified against the full sets. The false negative probability is at most ``miss_chance``
    for a pair at the threshold, and much lower for more similar pairs.

    A text that is null or contains no words has no shingles and is never linked. Rows with a null
    id are never linked either; they are kept with a null component. Rows sharing an id are treated
    as one document, and each receives its result. Other columns are ignored, and empty input
    returns an empty result.
    """
    if shingle_words < 1 or not 0 < similarity <= 1 or not 0 < miss_chance < 1:
        raise ValueError(
            "shingle_words must be positive, similarity and miss_chance in (0, 1]"
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    n_trees = lsh_forest.required_tree_count(similarity, miss_chance)
    signature_length = n_trees * lsh_forest.TRUNK_DIGITS
    texts = documents.select(col(id_column).cast("bigint"), text_bytes(text_column))
    texts = texts.toDF("id", "text")

    with intermediate_tables(documents.sparkSession) as store:
        signatures = store(_compute_signatures(texts, shingle_words, signature_length))
        eligible = signatures.filter(isnotnull("id") & (col("n_shingles") > 0))
        by_digest = eligible.groupBy("digest", "n_shingles", "signature")
        representatives = store(by_digest.agg(F.min("id").alias("id")))

        pairs, hot_buckets = lsh_forest.search(representatives, n_trees, store)
        candidates = store(
            _prefilter_pairs(pairs, representatives, threshold, signature_length)
        )
        candidate_docs = hot_buckets.select("id").union(
            candidates.select(explode(array("a", "b")))
        )
        candidate_docs = texts.join(
            broadcast_if_small(store(candidate_docs.distinct())), "id", "semi"
        )
        shingle_sets = _build_shingle_sets(candidate_docs, shingle_words, store)

        links = store(
            _verify_pairs(
                _limit_candidates_per_document(candidates, similarity),
                shingle_sets,
                threshold,
            )
        )
        components = connected_components(links, store)
        extra_links = store(
            _verify_pairs(
                _filter_cross_component_pairs(candidates, components),
                shingle_sets,
                threshold,
            )
        )
        extra_links = extra_links.union(
            store(
                find_links_in_hot_buckets(
                    hot_buckets, components, shingle_sets, threshold, store
                )
            )
        )
        if not extra_links.isEmpty():
            components = connected_components(links.union(extra_links), store)

        assignments = with_component(representatives, "id", components, "component")
        decisions = signatures.join(
            assignments.select("digest", "component"), "digest", "left"
        )
        component = when(isnotnull("id"), coalesce("component", "id"))
        decisions = decisions.select(
            "id", "n_shingles", component, equal_null("id", component)
        )
        return persist_result(
            decisions.toDF(id_column, "n_shingles", "component_id", "kept")
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one full row per :func:`find_near_duplicates` component, plus all null-id rows."""
    decisions = find_near_duplicates(
        documents,
        shingle_words,
        similarity,
        id_column=id_column,
        text_column=text_column,
    )
    key_counts = decisions.groupBy(col(id_column).alias("key"), "kept").count()
    duplicate_keys = key_counts.filter(
        isnotnull("key") & (~col("kept") | (col("count") > 1))
    )
    return apply_dedup_decisions(
        documents, col(id_column).cast("bigint"), persist_result(duplicate_keys)
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, signature_length: int
) -> DataFrame:
    """Compute each text's shingle count, 128-bit shingle set digest and MinHash signature."""
    hash_permutations = permutations(signature_length)

    def fingerprint_text(text: bytes) -> tuple[int, bytes, bytes]:
        shingles = shingle_set(text, shingle_words)
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        return len(shingles), digest, signature(shingles, hash_permutations).tobytes()

    return map_text_batches(
        texts,
        col("text"),
        lambda batch: zip(*map(fingerprint_text, batch.to_pylist()), strict=True),
        "n_shingles bigint, digest binary, signature binary",
    ).drop("text")


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, store: Store
) -> DataFrame:
    """Compute ``shingles`` and ``n_shingles`` per id, deduplicating if a ``row`` hash repeats."""

    def shingle_batch(batch: pyarrow.Array) -> list[list]:
        batch_sets = [shingle_set(text, shingle_words) for text in batch.to_pylist()]
        return [
            [shingles.tobytes() for shingles in batch_sets],
            [*map(len, batch_sets)],
        ]

    shingle_sets = map_text_batches(
        texts, col("text"), shingle_batch, "shingles binary, n_shingles bigint"
    )
    shingle_sets = store(
        shingle_sets.drop("text").withColumn("row", xxhash64("id", "shingles"))
    )
    duplicates = shingle_sets.groupBy("row").count().filter("count > 1")
    return shingle_sets if duplicates.isEmpty() else store(shingle_sets.distinct())


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, *columns: str
) -> DataFrame:
    for side in "ab":
        aliases = (f"{side}_{column}" for column in columns)
        pairs = pairs.join(attributes.select("id", *columns).toDF(side, *aliases), side)
    return pairs


def _prefilter_pairs(
    pairs: DataFrame, signatures: DataFrame, threshold: Fraction, signature_length: int
) -> DataFrame:
    """Filter candidate pairs by set size ratio and estimated similarity.

    The MinHash ``estimate`` may be at most five standard deviations below the threshold.
    """

    @arrow_udf("double")
    def estimate_similarity(left: pyarrow.Array, right: pyarrow.Array) -> pyarrow.Array:
        matches = concat_bytes(left)[0] == concat_bytes(right)[0]
        return pyarrow.array(matches.reshape(-1, signature_length).mean(1))

    size_columns = "a_n_shingles", "b_n_shingles"
    return (
        _join_pair_attributes(pairs, signatures, "n_shingles", "signature")
        .filter(
            least(*size_columns) * threshold.denominator
            >= greatest(*size_columns) * threshold.numerator
        )
        .select(
            "a",
            "b",
            estimate_similarity.asNondeterministic()("a_signature", "b_signature"),
        )
        .toDF("a", "b", "estimate")
        .filter(
            col("estimate")
            >= threshold - 5 * math.sqrt(threshold * (1 - threshold) / signature_length)
        )
    )


def _limit_candidates_per_document(
    candidates: DataFrame, similarity: float
) -> DataFrame:
    """Select each document's top candidate, plus up to two sampled from its likely matches."""
    symmetric_pairs = candidates.union(candidates.select("b", "a", "estimate"))
    estimate = col("estimate")
    pair_hashes = (xxhash64("a", "b"), F.hash("a", "b"))
    sort_keys = estimate, *(
        when(estimate >= similarity, pair_hash) for pair_hash in pair_hashes
    )
    selected = symmetric_pairs.groupBy("a").agg(
        array(*(max_by("b", key) for key in sort_keys)).alias("b")
    )
    pairs = selected.withColumn("b", explode("b")).select(
        least("a", "b"), greatest("a", "b")
    )
    return pairs.toDF("a", "b").distinct()


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = with_component(pairs, side, components, f"{side}_component")
    return pairs.filter(col("a_component") != col("b_component")).select("a", "b")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    @arrow_udf("boolean")
    def meets_threshold(left: pyarrow.Array, right: pyarrow.Array) -> pyarrow.Array:
        set_pairs = zip(
            deserialize_shingle_sets(left), deserialize_shingle_sets(right), strict=True
        )
        matches = [
            is_similar(overlap(a, b), len(a) + len(b), threshold) for a, b in set_pairs
        ]
        return pyarrow.array(matches, pyarrow.bool_())

    joined = _join_pair_attributes(pairs, shingle_sets, "shingles")
    return joined.filter(
        meets_threshold.asNondeterministic()("a_shingles", "b_shingles")
    ).select("a", "b")
