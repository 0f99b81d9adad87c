"""Subword tokenization by edge relaxation over a lattice built from a suffix array.

The occurrences of a piece form a contiguous range of the suffix array, so two binary searches per
piece find every edge. Edges are sorted by position and relaxed from left to right. Positions that
no edge spans split the text into independent segments. Relaxation is vectorized across segments,
one column (offset within a segment) at a time.

Unigram models select edges by score, as in the Viterbi algorithm. BPE models select an edge if
its piece is compatible with the preceding one, meaning BPE encodes their concatenation as those
same two pieces. Exactly one path consists only of compatible pairs, and it is the standard BPE
tokenization (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

from __future__ import annotations

from functools import cache, cached_property
from itertools import pairwise

import numpy

from millrace.llm.batches import lengths_to_offsets, expand_ranges
from millrace.llm.piece_model import BPE, NORMAL, UNKNOWN, PieceModel

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2_097_143
_NEG_INF = numpy.float32(-numpy.inf)
# So few segments exceed this many characters that a per-edge loop is faster than vectorizing.
_SHARED_COLUMNS = 4096


def suffix_array(char_ids: numpy.ndarray, depth: int) -> numpy.ndarray:
    """Return positions of zero-padded suffixes, sorted by at least ``depth`` leading characters.

    Uses a variant of prefix doubling in which each pass packs as many ranks as fit in one integer.
    """
    char_ids = numpy.append(char_ids, 0)
    ranks = (numpy.cumsum(numpy.bincount(char_ids) > 0) - 1)[char_ids]
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_length))
        padded = numpy.pad(ranks, (0, ranks_per_key * prefix_length))
        keys = numpy.zeros_like(ranks)
        for start in range(0, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys |= padded[start : start + len(ranks)]
        order = numpy.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order[order < len(char_ids) - 1]
        ranks[order] = lengths_to_offsets(numpy.diff(keys[order]) > 0)


class Lattice:
    """Lattice-based tokenizer for a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        [self.unknown] = model.ids_of(UNKNOWN)
        self._merges = _Merges(model) if model.algorithm == BPE else None
        usable_ids = self._merges.reachable if self._merges else model.ids_of(NORMAL)
        self._ids = numpy.array(
            sorted(usable_ids, key=model.pieces.__getitem__), numpy.int32
        )
        texts = numpy.array([model.pieces[piece_id] for piece_id in self._ids])
        self._lengths = numpy.ones(len(model.pieces), numpy.int32)
        self._lengths[self._ids] = numpy.strings.str_len(texts)
        self._scores = numpy.array(model.scores)
        self._scores[self.unknown] = self._scores[self._ids].min() - _UNKNOWN_PENALTY

        # Character ids start at 1 in code point order; 0 marks an out-of-vocabulary character.
        code_points = texts.view(numpy.uint32).reshape(len(texts), -1)
        alphabet = numpy.union1d(code_points, 0)
        self._letters = numpy.zeros(alphabet[-1] + 2, numpy.uint16)
        self._letters[alphabet] = numpy.arange(len(alphabet))
        self._depth = code_points.shape[1]
        char_ids = self._letters[code_points]
        self._lowest, self._highest = (
            bound.astype(">u2").view(f"S{2 * self._depth}").ravel()
            for bound in (char_ids, numpy.where(char_ids, char_ids, 0xFFFF))
        )

    def best_path(
        self, code_points: numpy.ndarray
    ) -> tuple[numpy.ndarray, numpy.ndarray]:
        """Tokenize the code points and return the piece ids and their start offsets.

        An out-of-vocabulary character maps to the unknown piece, so it can act as a text separator.
        """
        starts, piece_ids = self._edges(self._letters.take(code_points, mode="clip"))
        ends = starts + self._lengths[piece_ids]
        max_ends = numpy.zeros(len(code_points) + 1, numpy.int32)
        numpy.maximum.at(max_ends[1:], starts, ends)
        positions = numpy.arange(len(max_ends), dtype=numpy.int32)
        is_segment_boundary = numpy.maximum.accumulate(max_ends) <= positions
        columns = positions - numpy.maximum.accumulate(positions * is_segment_boundary)

        columns = columns.astype(numpy.min_scalar_type(columns.max()))[starts]
        order = numpy.argsort(columns, kind="stable")
        starts = starts[order]
        ends = ends[order]
        piece_ids = piece_ids[order]
        last_piece = numpy.full(len(max_ends), self.unknown, numpy.int32)
        relax = self._relax_by_merges if self._merges else self._relax_by_scores
        relax(
            numpy.stack([starts, ends, piece_ids]),
            lengths_to_offsets(numpy.bincount(columns)),
            last_piece,
        )

        is_piece_boundary = is_segment_boundary.copy()
        cursors = positions[is_segment_boundary][1:]
        while len(cursors):
            cursors = cursors - self._lengths[last_piece[cursors]]
            cursors = cursors[~is_segment_boundary[cursors]]
            is_piece_boundary[cursors] = True
        boundaries = positions[is_piece_boundary]
        return last_piece[boundaries[1:]], boundaries[:-1]

    def _edges(self, char_ids: numpy.ndarray) -> tuple[numpy.ndarray, numpy.ndarray]:
        """Return the start offset and piece id of every lattice edge.

        Positions with no matching single-character piece get an edge for the unknown piece.
        """
        order = suffix_array(char_ids, self._depth)
        padded = numpy.pad(char_ids, (0, self._depth)).astype(">u2")
        suffixes = numpy.ndarray(len(char_ids), self._lowest.dtype, padded, strides=2)
        lower_bounds = suffixes.searchsorted(self._lowest, "left", order)
        counts = suffixes.searchsorted(self._highest, "right", order) - lower_bounds
        starts = order[expand_ranges(lower_bounds, counts)]
        piece_ids = self._ids.repeat(counts)

        is_single_char = self._lengths[self._ids] == 1
        unknown_starts = numpy.delete(
            order, expand_ranges(lower_bounds[is_single_char], counts[is_single_char])
        )
        return (
            numpy.concatenate([starts, unknown_starts], dtype=numpy.int32),
            numpy.pad(
                piece_ids, (0, len(unknown_starts)), constant_values=self.unknown
            ),
        )

    def _relax_by_scores(
        self,
        edges: numpy.ndarray,
        column_offsets: numpy.ndarray,
        last_piece: numpy.ndarray,
    ) -> None:
        """Run the Viterbi forward pass, updating ``last_piece`` in place.

        The rows of ``edges`` hold starts, ends and piece ids. ``column_offsets`` holds the index
        of each lattice column's first edge.
        """
        best_scores = numpy.full(len(last_piece), -numpy.inf)
        for low, high in pairwise(column_offsets):
            starts, ends, piece_ids = edges[:, low:high]
            scores = self._scores[piece_ids] + (best_scores[starts] if low else 0)
            is_better = scores > best_scores[ends]
            best_scores[ends[is_better]], last_piece[ends[is_better]] = (
                scores[is_better],
                piece_ids[is_better],
            )

    def _relax_by_merges(
        self,
        edges: numpy.ndarray,
        column_offsets: numpy.ndarray,
        last_piece: numpy.ndarray,
    ) -> None:
        column_offsets = column_offsets[:_SHARED_COLUMNS]
        for low, high in pairwise(column_offsets):
            starts, ends, piece_ids = edges[:, low:high]
            is_compatible = self._merges.stay_apart(last_piece[starts], piece_ids)
            last_piece[ends[is_compatible]] = piece_ids[is_compatible]

        @cache
        def is_compatible_pair(left_id: int, right_id: int) -> bool:
            return self._merges.stay_apart(
                numpy.array([left_id]), numpy.array([right_id])
            ).item()

        last_piece_view = memoryview(last_piece)
        for start, end, piece_id in zip(
            *map(memoryview, edges[:, column_offsets[-1] :]), strict=True
        ):
            if is_compatible_pair(last_piece_view[start], piece_id):
                last_piece_view[end] = piece_id


class _Merges:
    """Precomputed BPE merge sequences, used to check whether adjacent pieces are compatible."""

    def __init__(self, model: PieceModel) -> None:
        vocab = {model.pieces[piece_id]: piece_id for piece_id in model.ids_of(NORMAL)}
        if not vocab.keys() >= {*"".join(vocab)}:
            raise ValueError("each letter of a BPE piece must be a piece itself")
        scores = {text: model.scores[piece_id] for text, piece_id in vocab.items()}
        self._size = len(model.pieces)
        merges = {
            vocab[text[:split]] * self._size + vocab[text[split:]]: score
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        } | {self._size**2: _NEG_INF}
        self._pairs = numpy.array(sorted(merges))
        self._pair_scores = numpy.float32(
            [merges[pair_key] for pair_key in self._pairs.tolist()]
        )

        # For each piece and merge step, store the first part, last part and next merge score.
        shape = self._size, max(map(len, vocab))
        self._heads, self._tails = numpy.full(
            (2, *shape), model.ids_of(UNKNOWN)[0], numpy.int32
        )
        self._next = numpy.full(shape, _NEG_INF)
        self.reachable = []
        for text, piece_id in vocab.items():
            parts = list(text)
            for step in range(len(text)):
                self._heads[piece_id, step], self._tails[piece_id, step] = (
                    vocab[parts[0]],
                    vocab[parts[-1]],
                )
                merge_scores = [
                    scores.get(left + right, -numpy.inf)
                    for left, right in pairwise(parts)
                ]
                if (best_score := max(merge_scores, default=-numpy.inf)) == -numpy.inf:
                    break
                self._next[piece_id, step] = best_score
                index = merge_scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            if len(parts) == 1:
                self.reachable.append(piece_id)

    @cached_property
    def _remembered(self) -> numpy.ndarray:
        """Fixed-size, direct-mapped cache whose entries are ``2 * pair_key + is_compatible``."""
        return numpy.full(_PAIR_CACHE_SIZE, -1)

    def stay_apart(
        self, left_ids: numpy.ndarray, right_ids: numpy.ndarray
    ) -> numpy.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces."""
        pair_keys = left_ids.astype(numpy.int64) * self._size + right_ids
        entries = self._remembered[pair_keys % _PAIR_CACHE_SIZE]
        [cache_misses] = (entries >> 1 != pair_keys).nonzero()
        if len(cache_misses):
            new_keys, inverse = numpy.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            new_entries = 2 * new_keys + self._replay(
                *numpy.divmod(new_keys, self._size)
            )
            self._remembered[new_keys % _PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return (entries & 1).astype(bool)

    def _replay(
        self, left_ids: numpy.ndarray, right_ids: numpy.ndarray
    ) -> numpy.ndarray:
        """Replay each pair's merges and return True where none crosses the piece boundary.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        is_compatible = numpy.ones(len(left_ids), bool)
        pair_indices = numpy.arange(len(left_ids))
        width = self._next.shape[1]
        left_state = left_ids * width
        right_state = right_ids * width
        while len(pair_indices):
            boundary_keys = (
                self._tails.take(left_state).astype(numpy.int64) * self._size
            )
            boundary_keys += self._heads.take(right_state)
            indices = self._pairs.searchsorted(boundary_keys)
            boundary_scores = numpy.where(
                self._pairs[indices] == boundary_keys,
                self._pair_scores[indices],
                _NEG_INF,
            )
            left_scores = self._next.take(left_state)
            right_scores = self._next.take(right_state)
            is_merged = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_compatible[pair_indices[is_merged]] = False
            is_active = ~is_merged & (
                numpy.maximum(left_scores, right_scores) > _NEG_INF
            )
            left_state = left_state + (left_scores >= right_scores)
            right_state = right_state + (left_scores < right_scores)
            pair_indices = pair_indices[is_active]
            left_state = left_state[is_active]
            right_state = right_state[is_active]
        return is_compatible
