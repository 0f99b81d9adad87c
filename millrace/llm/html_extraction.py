"""Main text extraction from web pages, using a tree-structured model trained on labelled pages."""

from __future__ import annotations

from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import compress, pairwise

import numpy
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, octet_length

from millrace.llm.batches import sanitize_utf8, map_text_batches
from millrace.llm.frames import bounded_sample
from millrace.llm.html_layouts import built_in_page
from millrace.llm.html_model import (
    IN_ARTICLE,
    ContentModel,
    fit_content_model,
    classify_zones,
)
from millrace.llm.html_tree import TEXT, Forest, parse_pages

MAX_SAMPLE_PAGES = 300
MAX_SAMPLE_PAGE_BYTES = 256 << 10
BUILT_IN_PAGES = 300


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    min_probability: float = 0.5,
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column of all blocks whose content probability exceeds ``min_probability``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    trimmed and joined with newlines in document order; a ``<br>`` ends a block. Scripts, styles,
    controls and hidden elements are always excluded. A page that is null, empty or has no content
    produces an empty string, and malformed markup is repaired on a best-effort basis. Any existing
    ``text`` column is overwritten, and empty input returns an empty result.
    """

    def extract_batch(html: pyarrow.Array) -> list[list[str]]:
        forest = parse_pages(html.to_pylist())
        return [
            _join_selected_blocks(forest, model.marginals(forest) > min_probability)
        ]

    return map_text_batches(
        pages, sanitize_utf8(html_column), extract_batch, "text string"
    )


def fit_extractor(
    pages: DataFrame,
    label_column: str | None = None,
    max_pages: int = MAX_SAMPLE_PAGES,
    max_page_bytes: int = MAX_SAMPLE_PAGE_BYTES,
    built_in_pages: int = BUILT_IN_PAGES,
    l2_penalty: float = 1.0,
    html_column: str = "html",
) -> ContentModel:
    """Fit a model on at most ``max_pages`` pages of up to ``max_page_bytes``, plus built-in layouts.

    ``label_column`` holds a page's main text, one line per block. If it is not given, labels are
    derived from the article declared in each page's markup. Pages with a null label or without
    such markup are skipped. If no pages remain, the model is trained on the built-in layouts only.
    """
    label = sanitize_utf8(label_column) if label_column else lit("")
    labelled = pages.filter(isnotnull(label_column)) if label_column else pages
    labelled = labelled.select(
        sanitize_utf8(html_column).alias("html"), label.alias("label")
    )
    labelled = labelled.filter(octet_length("html").between(1, max_page_bytes))
    examples = [
        tuple(row) for row in bounded_sample(labelled, "html", max_pages).collect()
    ]
    if examples and not label_column:
        html = [page for page, _ in examples]
        forest = parse_pages(html)
        auto_labelled = zip(
            html,
            _join_selected_blocks(forest, classify_zones(forest) == IN_ARTICLE),
            strict=True,
        )
        examples = [(page, article) for page, article in auto_labelled if article]
    examples += map(built_in_page, range(built_in_pages))
    if not examples:
        raise ValueError("there is no labelled page to learn from")

    forest = parse_pages(page for page, _ in examples)
    block_labels = [
        _align_blocks_to_lines(forest.blocks[start:end], main_text.split("\n"))
        for (start, end), (_, main_text) in zip(
            _block_ranges(forest), examples, strict=True
        )
    ]
    return fit_content_model(forest, numpy.concatenate(block_labels), l2_penalty)


def _block_ranges(forest: Forest) -> list[tuple[int, int]]:
    """Return each page's ``(start, end)`` index range in ``forest.blocks``."""
    page_ids = numpy.arange(forest.pages[-1] + 2)
    return list(
        pairwise(numpy.searchsorted(forest.pages[forest.kinds == TEXT], page_ids))
    )


def _join_selected_blocks(forest: Forest, is_selected: numpy.ndarray) -> list[str]:
    block_mask = is_selected[forest.kinds == TEXT].tolist()
    return [
        "\n".join(compress(forest.blocks[start:end], block_mask[start:end]))
        for start, end in _block_ranges(forest)
    ]


def _align_blocks_to_lines(
    blocks: Sequence[str], lines: Sequence[str]
) -> numpy.ndarray:
    """Return a mask of the blocks that match ``lines``.

    Among identical blocks, the one in the longest matching run is selected.
    """
    is_content = numpy.zeros(len(blocks), bool)
    for start, _, size in SequenceMatcher(None, blocks, lines).get_matching_blocks():
        is_content[start : start + size] = True
    return is_content
