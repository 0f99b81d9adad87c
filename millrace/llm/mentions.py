"""Find lexicon terms in text and detect whether they are quoted or addressed to someone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy
import pyarrow
import pyarrow.compute

from millrace.llm.batches import concat_code_points
from millrace.llm.lexicon import Term, compile_lexicon

# Symbols treated as part of a word when they appear between two of its letters, as in "f*ol".
_IN_WORD_SYMBOLS = [*map(ord, "*@$!#")]
_QUOTATION_MARKS = [*map(ord, "\"'`«»‘’‚“”„")]


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers applied to a mention's weight based on its context.

    A mention is quoted if quotation marks open and close within ``quote_chars`` of it. It is
    reported if one of the ``reporting_words`` is among the preceding ``cue_words`` words. If it is
    neither, it is addressed if one of the ``addressing_words`` is within that range on either side.
    """

    quoted: float = 0.15
    reported: float = 0.3
    addressed: float = 2.0
    quote_chars: int = 120
    cue_words: int = 4
    reporting_words: tuple[str, ...] = (
        *(
            "said",
            "says",
            "wrote",
            "called",
            "calls",
            "calling",
            "quote",
            "quoted",
            "reported",
        ),
        *("word", "words", "term", "terms", "insult", "insults", "slur", "slurs"),
    )
    addressing_words: tuple[str, ...] = ("you", "your", "youre", "yourself")


class Mentions(NamedTuple):
    """The text index, batch-wide word index, form and context multiplier of each mention.

    Form ``2 * n`` is an exact match of term ``n``, and ``2 * n + 1`` is any misspelling of it.
    The word indices of text ``i`` start at ``word_offsets[i]``.
    """

    texts: numpy.ndarray
    places: numpy.ndarray
    forms: numpy.ndarray
    factors: numpy.ndarray
    word_offsets: numpy.ndarray


class Matcher:
    """Finds term mentions and surrounding cue words in a single automaton pass."""

    def __init__(self, terms: Sequence[Term], context: ContextWeights) -> None:
        self.terms = tuple(terms)
        self._context = context
        cues = [
            Term(word) for word in (*context.reporting_words, *context.addressing_words)
        ]
        self._cue_count = len(cues)
        self._automaton = compile_lexicon([*cues, *terms])

    def find(self, texts: pyarrow.Array) -> Mentions:
        """Return all mentions in order of occurrence. Matching is case-insensitive."""
        context = self._context
        codes, offsets = concat_code_points(pyarrow.compute.utf8_lower(texts))
        in_word = numpy.strings.isalnum(codes.view("<U1"))
        separators = numpy.flatnonzero(in_word[:-2] & ~in_word[1:-1] & in_word[2:]) + 1
        in_word[separators] = numpy.isin(codes[separators], _IN_WORD_SYMBOLS)
        starts, ends = (
            numpy.flatnonzero(numpy.diff(in_word, prepend=False)).reshape(-1, 2).T
        )
        word_offsets = numpy.searchsorted(starts, offsets)

        term_ids, edits = self._automaton.match(codes, starts, ends)
        positions = numpy.flatnonzero(term_ids >= self._cue_count)
        text_ids = numpy.searchsorted(word_offsets, positions, "right") - 1
        forms = 2 * (term_ids[positions] - self._cue_count) + (edits[positions] > 0)

        cue_positions = numpy.flatnonzero(
            (term_ids >= 0) & (term_ids < self._cue_count)
        )
        is_reporting_cue = term_ids[cue_positions] < len(context.reporting_words)
        window_starts = numpy.maximum(
            positions - context.cue_words, word_offsets[text_ids]
        )
        window_ends = numpy.minimum(
            positions + context.cue_words + 1, word_offsets[text_ids + 1]
        )
        is_reported = _any_within(
            cue_positions[is_reporting_cue], window_starts, positions
        )
        is_addressed = _any_within(
            cue_positions[~is_reporting_cue], window_starts, window_ends
        )

        quote_starts, quote_ends = _enclosing_marks(codes, in_word, starts[positions])
        is_quoted = (quote_starts >= offsets[text_ids]) & (
            quote_ends < offsets[text_ids + 1]
        )
        max_distance = numpy.maximum(
            starts[positions] - quote_starts, quote_ends - ends[positions]
        )
        is_quoted &= max_distance <= context.quote_chars

        is_addressed &= ~is_quoted & ~is_reported
        factors = context.quoted**is_quoted * context.reported**is_reported
        factors *= context.addressed**is_addressed
        return Mentions(text_ids, positions, forms, factors, word_offsets)


def _any_within(
    positions: numpy.ndarray, low: numpy.ndarray, high: numpy.ndarray
) -> numpy.ndarray:
    return numpy.searchsorted(positions, high) > numpy.searchsorted(positions, low)


def _enclosing_marks(
    codes: numpy.ndarray, in_word: numpy.ndarray, positions: numpy.ndarray
) -> tuple[numpy.ndarray, numpy.ndarray]:
    """Return the offsets of the nearest quotation marks before and after each position.

    If the preceding mark is not an opening quote, or the following mark is not a closing quote,
    its offset is an out-of-range sentinel. Apostrophes within words are ignored.
    """
    symbols = numpy.flatnonzero(~in_word & (codes > 0x20))
    marks = symbols[numpy.isin(codes[symbols], _QUOTATION_MARKS)]
    marks = marks[~(in_word[marks - 1] & in_word[marks + 1])]
    is_opening = in_word[marks + 1]
    next_mark = numpy.searchsorted(marks, positions)
    quote_starts = numpy.append(-1, numpy.where(is_opening, marks, -1))
    quote_ends = numpy.append(numpy.where(is_opening, len(codes), marks), len(codes))
    return quote_starts[next_mark], quote_ends[next_mark]
