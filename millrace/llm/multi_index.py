"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Vectors are split into two halves, each with its own codebook, and a cell is a pair of codes. The
squared distance to a cell is the sum of the squared distances to its two codes, so multi-sequence
traversal can enumerate cells nearest first. A vector probes only cells whose distance exceeds that
of its own cell by at most a shared slack, so vectors near a cell boundary probe more cells than
those in the interior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy
import pyarrow
import pyarrow.compute

from millrace.llm.batches import expand_ranges

BLOCK_ROWS = 1024
_LLOYD_STEPS = 10


def unit_vectors(
    vectors: pyarrow.Array | pyarrow.ChunkedArray, dimension: int
) -> numpy.ndarray:
    """Convert lists of finite numbers to L2-normalized float64 rows.

    Shorter lists are zero-padded and longer ones are wrapped around, so that every vector can be
    indexed.
    """
    normalized = numpy.empty((len(vectors), dimension))
    for start in range(0, len(vectors), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        normalized[block] = _to_unit_block(vectors[block], dimension)
    return normalized


def _to_unit_block(
    vectors: pyarrow.Array | pyarrow.ChunkedArray, dimension: int
) -> numpy.ndarray:
    lengths = pyarrow.compute.list_value_length(vectors).to_numpy()
    values = pyarrow.compute.list_flatten(vectors).to_numpy().astype(numpy.float64)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    values /= numpy.maximum.reduceat(abs(values), lengths.cumsum() - lengths).repeat(
        lengths
    )
    if (lengths != dimension).any():
        columns = expand_ranges(numpy.zeros_like(lengths), lengths) % dimension
        flat_indices = numpy.arange(len(lengths)).repeat(lengths) * dimension + columns
        values = numpy.bincount(flat_indices, values, len(lengths) * dimension)
    return _normalize_rows(values.reshape(-1, dimension))


def _normalize_rows(rows: numpy.ndarray) -> numpy.ndarray:
    return rows / numpy.maximum(numpy.linalg.norm(rows, axis=-1, keepdims=True), 1e-300)


def split_into_blocks(rows: numpy.ndarray) -> list[numpy.ndarray]:
    """Split rows into blocks small enough to compare against a full codebook."""
    return [
        rows[start : start + BLOCK_ROWS] for start in range(0, len(rows), BLOCK_ROWS)
    ]


@dataclass(frozen=True)
class CodeDistances:
    """Squared distances from each vector to the codes of each half, relative to the nearest."""

    first: numpy.ndarray
    second: numpy.ndarray

    def cells(self) -> numpy.ndarray:
        """Return the id of each vector's nearest cell."""
        return self.first.argmin(1) * self.second.shape[1] + self.second.argmin(1)

    def slack_to(self, rows: numpy.ndarray, cells: numpy.ndarray) -> numpy.ndarray:
        """Return the slack each given vector needs to probe the corresponding cell."""
        first_codes, second_codes = numpy.divmod(cells, self.second.shape[1])
        return self.first[rows, first_codes] + self.second[rows, second_codes]

    def visits(self, slack: float) -> tuple[numpy.ndarray, numpy.ndarray]:
        """Return the (row, cell) pairs to probe, using a vectorized multi-sequence traversal.

        With both code lists sorted, the next cell is always the first unvisited cell of some code
        in the first list. These cells form the frontier, and each step takes the nearest one.
        """
        first_codes = self.first.argsort(1)
        second_codes = self.second.argsort(1)
        first = numpy.take_along_axis(self.first, first_codes, 1)
        first = first[:, : (first <= slack).sum(1).max()]
        second = numpy.take_along_axis(self.second, second_codes, 1)
        second = numpy.pad(second, [(0, 0), (0, 1)], constant_values=numpy.inf)
        frontier = first.copy()
        cursors = numpy.zeros(first.shape, numpy.int64)

        rows = numpy.arange(len(first))
        probe_rows = []
        probe_cells = []
        while len(rows):
            nearest = frontier[rows].argmin(1)
            within_slack = frontier[rows, nearest] <= slack
            rows = rows[within_slack]
            nearest = nearest[within_slack]
            second_rank = cursors[rows, nearest]
            cell_offset = first_codes[rows, nearest] * second_codes.shape[1]
            probe_rows.append(rows)
            probe_cells.append(cell_offset + second_codes[rows, second_rank])
            cursors[rows, nearest] += 1
            frontier[rows, nearest] = (
                first[rows, nearest] + second[rows, second_rank + 1]
            )
        return numpy.concatenate(probe_rows), numpy.concatenate(probe_cells)


def required_slack(
    left: CodeDistances,
    left_rows: numpy.ndarray,
    right: CodeDistances,
    right_rows: numpy.ndarray,
) -> numpy.ndarray:
    """Return the slack needed to find each pair, probing from the vector with the lower cell id."""
    left_cells = left.cells()[left_rows]
    right_cells = right.cells()[right_rows]
    forward = left.slack_to(left_rows, right_cells)
    reverse = right.slack_to(right_rows, left_cells)
    return numpy.where(left_cells <= right_cells, forward, reverse)


@dataclass(frozen=True)
class Grid:
    """The codebooks for the first and second halves of the vectors."""

    first: numpy.ndarray
    second: numpy.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of the vectors that the grid was fitted on."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        """The total number of cells. Cell ids are zero-based."""
        return len(self.first) * len(self.second)

    def place(self, vectors: numpy.ndarray) -> CodeDistances:
        """Compute the excess distances from unit vectors to the codes in both codebooks."""
        first, second = numpy.hsplit(vectors, [self.first.shape[1]])
        return CodeDistances(
            _excess_distances(first, self.first), _excess_distances(second, self.second)
        )

    def slacks_at(self, vectors: numpy.ndarray, cosine: float) -> numpy.ndarray:
        """Return the slack each unit vector needs to find a random neighbour at ``cosine``."""
        rng = numpy.random.default_rng(0)
        slacks = []
        for block in split_into_blocks(vectors):
            noise = rng.standard_normal(block.shape)
            orthogonal = _normalize_rows(
                noise - block * (noise * block).sum(1, keepdims=True)
            )
            rotated = cosine * block + numpy.sqrt(1 - cosine**2) * orthogonal
            rows = numpy.arange(len(block))
            slacks.append(
                required_slack(self.place(block), rows, self.place(rotated), rows)
            )
        return numpy.concatenate(slacks)


def fit_grid(
    sample: numpy.ndarray, num_first_codes: int, num_second_codes: int
) -> Grid:
    """Run k-means on each half of the sampled unit vectors, which must be in random order."""
    first, second = numpy.hsplit(sample, [sample.shape[1] // 2])
    return Grid(
        _fit_codebook(first, num_first_codes), _fit_codebook(second, num_second_codes)
    )


def _excess_distances(points: numpy.ndarray, codebook: numpy.ndarray) -> numpy.ndarray:
    distances = (codebook**2).sum(1) - 2 * points @ codebook.T
    return distances - distances.min(1, keepdims=True)


def _fit_codebook(points: numpy.ndarray, num_codes: int) -> numpy.ndarray:
    codebook = points[:num_codes].copy()
    for _ in range(_LLOYD_STEPS):
        nearest = [
            _excess_distances(block, codebook).argmin(1)
            for block in split_into_blocks(points)
        ]
        nearest = numpy.concatenate(nearest)
        sums = numpy.zeros_like(codebook)
        counts = numpy.bincount(nearest, minlength=len(codebook))
        numpy.add.at(sums, nearest, points)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook


def find_dense_centres(
    vectors: numpy.ndarray, cosine: float, min_size: int
) -> numpy.ndarray:
    """Return the normalized centroids of dense clusters of unit vectors.

    A cluster has at least ``min_size`` vectors whose similarity to its seed is at least ``cosine``.
    """
    density = [
        (block @ vectors.T >= cosine).sum(1) for block in split_into_blocks(vectors)
    ]
    density = numpy.concatenate(density)
    centres = []
    unassigned = numpy.ones(len(vectors), bool)
    for seed in numpy.argsort(-density, kind="stable")[: (density >= min_size).sum()]:
        if (
            unassigned[seed]
            and (cluster := unassigned & (vectors @ vectors[seed] >= cosine)).sum()
            >= min_size
        ):
            centres.append(_normalize_rows(vectors[cluster].mean(0)))
            unassigned &= ~cluster
    return numpy.reshape(centres, (-1, vectors.shape[1]))
