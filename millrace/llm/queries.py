"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length, sha2

from millrace.llm.embedding_dedup import embedding_duplicates
from millrace.llm.exact_dedup import find_exact_duplicates
from millrace.llm.html_extraction import extract_main_text, fit_extractor
from millrace.llm.mixing import plan_mix, with_word_count
from millrace.llm.near_dedup import find_near_duplicates
from millrace.llm.piece_model import PieceModel, read_piece_model
from millrace.llm.pieces import encode_pieces
from millrace.llm.quality import fit_quality, score_quality
from millrace.llm.token_counts import count_tokens
from millrace.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from millrace.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality bigint, toxic bigint")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label bigint")
PAGES = Table("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
SOURCE_WEIGHTS = (5, 2, 1)


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels outside the holdout set."""
    labels = LABELS.read(spark, data_dir).filter(~is_held_out())
    return fit_toxicity(DOCUMENTS.read(spark, data_dir), labels)


def piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return read_piece_model(_tokenizer_file(PIECE_MODEL, tokenizer_dir))


def _tokenizer_file(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose 4-word shingles have Jaccard similarity >= 0.8."""
    return find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), shingle_words=4, similarity=0.8
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to be at least grade 1.

    Grades are 0 for low quality, 1 for high quality but toxic, and 2 for high quality and
    non-toxic.
    """
    documents = DOCUMENTS.read(spark, data_dir)
    grade = col("quality") * (2 - coalesce("toxic", lit(0)))
    ratings = (
        LABELS.read(spark, data_dir).filter(~is_held_out()).withColumn("grade", grade)
    )
    scored = score_quality(documents, fit_quality(documents, ratings, top_grade=2))
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "expected_grade", "tail_probability", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scored = score_toxicity(
        DOCUMENTS.read(spark, data_dir), toxicity_model(spark, data_dir)
    )
    held_out = is_held_out().alias("held_out")
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, "n_mentions")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and duplicate group.

    Vectors are linked if they share a label and have a cosine similarity of at least 0.93.
    """
    return embedding_duplicates(
        EMBEDDINGS.read(spark, data_dir), 0.93, group_column="label"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    documents = DOCUMENTS.read(spark, data_dir)
    encoded = encode_pieces(documents, piece_model(tokenizer_dir), verify=True)
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page, removing boilerplate."""
    pages = PAGES.read(spark, data_dir)
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages, fit_extractor(pages)).select(
        "page_id", "url", "text", n_chars
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with a SHA-256 text digest for auditing."""
    digest = sha2(coalesce("text", lit("")), 256)
    decisions = find_exact_duplicates(
        DOCUMENTS.read(spark, data_dir).withColumn("text_sha256", digest)
    )
    return decisions.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized, source-weighted mix."""
    mix_plan = plan_mix(
        with_word_count(DOCUMENTS.read(spark, data_dir), "size"), SOURCE_WEIGHTS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    path = _tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    return count_tokens(DOCUMENTS.read(spark, data_dir), path).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
