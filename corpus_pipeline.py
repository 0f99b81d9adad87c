"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve every input column, regardless of its name. Every stage
treats null text as an empty string and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.mixing import mix
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.pieces import encode_pieces
from millrace.llm.queries import DOCUMENTS, SOURCE_WEIGHTS, piece_model, toxicity_model
from millrace.llm.toxicity import drop_toxic
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import save
from millrace.storage.workspace import get_shared_root

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``.

    Duplicate rows get the same prediction.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id even if that row repeats."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts sharing 80% of their 5-word shingles, keeping one row with the smallest id.

    Rows with no words or a null id never match another row, so they are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its share of the remaining words."""
    return mix(docs, SOURCE_WEIGHTS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids, verifying that they round-trip."""
    return encode_pieces(docs, piece_model(), verify=True).drop("text")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    A stage's output in the shared directory is deleted once the next stage has written its own.
    """
    fs = FileSystem(spark)
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = fs.new_folder(get_shared_root(spark), f"corpus-{name}")
        docs = save(stage(spark, docs, sf_dir), f"{stage_dir}/rows")
        log.info("stage %s has written %d rows", name, docs.count())
        if previous_dir:
            fs.discard(previous_dir)
        previous_dir = stage_dir
    return docs
