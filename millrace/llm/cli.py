"""Command-line interface: ``python -m millrace.llm <command> --input PATH [options]``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from millrace.cli.options import add_command, add_report, report
from millrace.llm import (
    chat,
    embedding_dedup,
    exact_dedup,
    html_extraction,
    mixing,
    near_dedup,
    pieces,
    quality,
    token_counts,
    toxicity,
)
from millrace.llm.piece_model import read_piece_model
from millrace.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command on Parquet input. Return 0 on success and 1 on failure."""
    given = build_parser().parse_args(argv)
    try:
        spark = build_session(f"millrace {given.command}")
        report(given.run(spark.read.parquet(given.input), given), given)
    except Exception:
        log.exception("%s failed", given.command)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "millrace.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def register(
        handler: Callable[[DataFrame, Namespace], DataFrame], **paths: str
    ) -> Callable:
        return add_command(
            subparsers, handler, add_report, input="Parquet files", **paths
        ).add_argument

    register(extract)(
        "--label-column", help="the main text of the pages that are labelled"
    )
    add_option = register(grade, ratings="Parquet files of doc_id and grade")
    add_option("--top-grade", type=int, required=True)
    add_option("--min-grade", type=int, default=1)
    add_option = register(drop_toxic, labels="Parquet files of doc_id and toxic")
    add_option(
        "--terms", nargs="+", default=[], help="abusive words besides the learned ones"
    )
    add_option("--threshold", type=float, default=toxicity.THRESHOLD)
    register(drop_copies)
    add_option = register(drop_near_copies)
    add_option("--shingle-words", type=int, default=near_dedup.SHINGLE_WORDS)
    add_option("--similarity", type=float, default=near_dedup.SIMILARITY)
    add_option = register(group_embeddings)
    add_option("--min-cosine", type=float, default=embedding_dedup.MIN_COSINE)
    add_option("--within", metavar="COLUMN", help="link only vectors that agree in it")
    add_option = register(mix)
    add_option(
        "--weights",
        nargs="+",
        type=_parse_source_weight,
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    add_option(
        "--budget",
        type=float,
        default=1.0,
        help="the mix's words per word of the input",
    )
    add_option("--max-repeats", type=float, default=mixing.MAX_REPEATS)
    register(format_chats)("--turns-per-part", type=int, metavar="N")
    register(count_tokens, tokenizer="a JSON file of the tokenizers package")
    register(encode, model="a SentencePiece model")
    register(decode, model="a SentencePiece model")
    return parser


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def extract(pages: DataFrame, given: Namespace) -> DataFrame:
    """Replace each page's HTML with its extracted main text."""
    model = html_extraction.fit_extractor(pages, given.label_column)
    return html_extraction.extract_main_text(pages, model).drop("html")


def grade(documents: DataFrame, given: Namespace) -> DataFrame:
    """Train a quality model on ratings and add each document's expected grade and verdict."""
    ratings_df = documents.sparkSession.read.parquet(given.ratings)
    model = quality.fit_quality(documents, ratings_df, given.top_grade)
    return quality.score_quality(documents, model, given.min_grade)


def drop_toxic(documents: DataFrame, given: Namespace) -> DataFrame:
    """Train a toxicity classifier on labels and drop toxic documents."""
    labels_df = documents.sparkSession.read.parquet(given.labels)
    model = toxicity.fit_toxicity(documents, labels_df, given.terms)
    return toxicity.drop_toxic(documents, model, given.threshold)


def drop_copies(documents: DataFrame, given: Namespace) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return exact_dedup.drop_exact_duplicates(documents)


def drop_near_copies(documents: DataFrame, given: Namespace) -> DataFrame:
    """Deduplicate documents by shingle similarity."""
    return near_dedup.drop_near_duplicates(
        documents, given.shingle_words, given.similarity
    )


def group_embeddings(embeddings: DataFrame, given: Namespace) -> DataFrame:
    """Report each vector's similarity links and near-duplicate group."""
    find_duplicates = embedding_dedup.embedding_duplicates
    return find_duplicates(embeddings, given.min_cosine, group_column=given.within)


def mix(documents: DataFrame, given: Namespace) -> DataFrame:
    """Upsample or downsample each source to its weighted share of words."""
    return mixing.mix(documents, dict(given.weights), given.budget, given.max_repeats)


def format_chats(turns: DataFrame, given: Namespace) -> DataFrame:
    """Render conversations as ChatML, with loss spans for training."""
    return chat.format_conversations(turns, turns_per_part=given.turns_per_part)


def count_tokens(documents: DataFrame, given: Namespace) -> DataFrame:
    """Add each document's token count."""
    return token_counts.count_tokens(documents, given.tokenizer)


def encode(documents: DataFrame, given: Namespace) -> DataFrame:
    """Replace each text with its SentencePiece IDs."""
    return pieces.encode_pieces(documents, read_piece_model(given.model)).drop("text")


def decode(encoded: DataFrame, given: Namespace) -> DataFrame:
    """Replace SentencePiece IDs with the decoded text."""
    return pieces.decode_pieces(encoded, read_piece_model(given.model)).drop(
        "piece_ids"
    )
