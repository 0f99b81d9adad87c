"""Near-duplicate detection by embedding cosine similarity, using an inverted multi-index.

Identical vectors are deduplicated first. Each vector is then assigned to a cell and compared with
the vectors in the cells it probes. Cells that share a first code form a strip, which is processed
in tiles. A tile returns a link count and one edge per vector rather than all matching pairs. The
search slack, which controls how many cells are probed, is calibrated against brute-force search.

A large cluster of near duplicates would still require all pairwise comparisons, so the densest
clusters get a core: a ball in which the triangle inequality guarantees that all vectors are linked.
Links within a core are counted without comparison. Vectors outside the core search for its members
as usual.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy
import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    count,
    equal_null,
    exists,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.batches import lengths_to_offsets
from millrace.llm.components import (
    connected_components,
    min_reachable_nodes,
    with_component,
)
from millrace.llm.frames import (
    Store,
    bounded_sample,
    broadcast_if_small,
    intermediate_tables,
    persist_result,
)
from millrace.llm.multi_index import (
    BLOCK_ROWS,
    Grid,
    find_dense_centres,
    fit_grid,
    required_slack,
    unit_vectors,
)
from millrace.llm.tiles import compare_in_tiles

MIN_COSINE = 0.93
TARGET_RECALL = 0.98
MAX_SAMPLE_ROWS = 65_536
# Target number of vectors per grid cell for the largest group.
CELL_ROWS = 32
# Maximum total number of vector elements on one side of a tile.
BLOCK_VALUES = 1 << 22
# Number of sampled query vectors compared with all rows to measure recall.
RECALL_QUERIES = 512
# Number of sampled vectors used to calibrate the grid, and how many a cluster needs to get a core.
_TRIAL_ROWS, _CORE_MEMBERS = 4096, 16
_FEWEST_FITTED_ROWS = 1024
_SAMPLE_ROWS_PER_CODE = 32
_COSINES_AT_ONCE = 1 << 20
_SLACK_STEP = 1 / 1024


@dataclass(frozen=True)
class Index:
    """A fitted multi-index: the grid, its search slack and the core centres.

    ``recall`` is the fraction of ground-truth pairs the index finds, or None if there were none.
    """

    grid: Grid
    slack: float
    recall: float | None
    centres: numpy.ndarray
    min_cosine: float

    def route(self, vectors: pyarrow.Array) -> pyarrow.StructArray:
        """Return each vector's ``cell``, ``core`` and the inverted lists to probe (``visits``).

        Cores are numbered from 1; 0 means no core. Each cell has one inverted list per core and
        one for all other vectors. A vector skips lower-numbered cells and the lists of its own
        core, so that each pair is considered only once.
        """
        normalized = unit_vectors(vectors, self.grid.dimension)
        placement = self.grid.place(normalized)
        assigned_cells = placement.cells()
        rows, cells = placement.visits(self.slack)
        rows, cells = (
            rows[cells >= assigned_cells[rows]],
            cells[cells >= assigned_cells[rows]],
        )

        radius = _core_radius(self.min_cosine)
        angles = numpy.arccos(numpy.clip(normalized @ self.centres.T, -1, 1))
        fits_dimension = (
            vectors.value_lengths().to_numpy()[:, None] <= self.grid.dimension
        )
        cores = numpy.pad(fits_dimension & (angles <= radius), [(0, 0), (1, 0)]).argmax(
            1
        )
        should_probe = numpy.pad(angles <= 3 * radius + 1e-5, [(0, 0), (1, 0)])
        should_probe[numpy.arange(len(normalized)), cores] = False
        should_probe[:, 0] = True
        probe_idx, core = should_probe[rows].nonzero()
        list_ids = (cells[probe_idx] + core * self.grid.cell_count)[
            numpy.argsort(rows[probe_idx])
        ]
        offsets = lengths_to_offsets(
            numpy.bincount(rows[probe_idx], minlength=len(normalized))
        )
        columns = [
            assigned_cells,
            cores,
            pyarrow.ListArray.from_arrays(offsets, list_ids),
        ]
        return pyarrow.StructArray.from_arrays(columns, ["cell", "core", "visits"])


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    target_recall: float = TARGET_RECALL,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id``, ``kept``, ``measured_recall``.

    Vectors with the same length and group are linked if the search finds a cosine similarity of at
    least ``min_cosine`` in double precision. Each connected component is identified by its minimum
    id, which is the one kept. The index is fitted on at most ``max_sample_rows`` vectors but covers
    all vectors. It achieves ``target_recall`` on pairs exactly at the threshold, and at least that
    on the ground-truth pairs of a query sample. The latter is reported as ``measured_recall``.

    A vector that is null, empty or zero, has a null or non-finite element, or has a null group or
    id has no links and is kept. Duplicate rows count as separate vectors linked to each other, and
    rows with the same id belong to the same component. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not 0 < min_cosine < 1 or not 0 < target_recall <= 1:
        raise ValueError("min_cosine must lie in (0, 1) and target_recall in (0, 1]")
    group = col(group_column) if group_column else lit(0)
    rows = embeddings.select(col(id_column).cast("bigint"), group, vector_column)
    rows = rows.toDF("id", "group", "vector")
    hashes = (xxhash64(lit(salt), "group", "vector") for salt in range(2))
    rows = rows.withColumn("digest", when(_is_valid_vector(), struct(*hashes)))

    with intermediate_tables(embeddings.sparkSession) as store:
        grouped = rows.filter(isnotnull("digest")).groupBy("digest", "group", "vector")
        distinct = grouped.agg(F.min("id").alias("id"), count("*").alias("copies"))
        node_columns = {"length": size("vector"), "node": monotonically_increasing_id()}
        distinct = store(distinct.withColumns(node_columns))
        index = fit_index(distinct, min_cosine, target_recall, max_sample_rows)
        routed = store(_route_vectors(distinct, index))
        edges = store(
            _find_links_in_lists(routed, index, store).union(
                _find_links_in_cores(routed, store)
            )
        )

        components = connected_components(edges.filter(col("a") != col("b")), store)
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        labelled = with_component(
            distinct.join(link_counts, "node", "left"), "id", components, "component"
        )
        n_links = col("copies") - 1 + coalesce("links", lit(0))
        labelled = labelled.select("digest", "component", n_links.alias("n_links"))
        component = coalesce("component", "id")
        decisions = rows.join(store(labelled), "digest", "left").select(
            col("id").alias(id_column),
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            equal_null("id", component).alias("kept"),
            lit(index.recall).cast("double").alias("measured_recall"),
        )
        return persist_result(decisions)


def _is_valid_vector() -> Column:
    """Check for a non-null id and group and a finite, non-zero vector without null elements.

    Spark sorts NaN above infinity, so one upper bound on the largest magnitude excludes both.
    """
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_keys = isnotnull("id") & isnotnull("group")
    return has_keys & (max_abs > 0) & (max_abs < math.inf) & ~exists("vector", isnull)


def _core_radius(min_cosine: float) -> float:
    """Return half the maximum angle between linked vectors, minus a margin for rounding error."""
    return math.acos(min_cosine) / 2 - 1e-6


def fit_index(
    vectors: DataFrame, min_cosine: float, target_recall: float, max_sample_rows: int
) -> Index:
    """Fit codebooks sized for the largest group and pick the minimum slack for the target recall."""
    group_sizes = vectors.groupBy("group", "length").count()
    largest_group = group_sizes.agg(F.max(struct("count", "length"))).first()[0]
    if largest_group is None:
        return Index(
            fit_grid(numpy.eye(2), 1, 1), 0.0, None, numpy.empty((0, 2)), min_cosine
        )
    group_rows, dimension = largest_group
    codebook_sizes = _codebook_sizes(group_rows, dimension, max_sample_rows)
    training_rows = max(
        _FEWEST_FITTED_ROWS, _SAMPLE_ROWS_PER_CODE * max(codebook_sizes)
    )
    sample_rows = min(max_sample_rows, _TRIAL_ROWS + training_rows)
    vectors = vectors.select(
        "digest", "node", "vector", xxhash64("group", "length").alias("key")
    )
    sample = bounded_sample(vectors, "digest", sample_rows).drop("digest").toArrow()
    normalized = unit_vectors(sample["vector"], dimension)

    # Training vectors lie farther from cell boundaries, so calibrate on held-out ones if possible.
    grid = fit_grid(normalized[-training_rows:], *codebook_sizes)
    calibration_set = numpy.resize(normalized, (_TRIAL_ROWS, dimension))
    slack = numpy.quantile(
        grid.slacks_at(calibration_set, min_cosine), target_recall, method="higher"
    )
    queries = sample.take(numpy.arange(min(RECALL_QUERIES, len(sample))))
    slacks, pair_counts = _measure_required_slack(vectors, queries, grid, min_cosine)
    recall = None
    if pair_counts.any():
        measured_slack = numpy.quantile(
            slacks, target_recall, weights=pair_counts, method="inverted_cdf"
        )
        slack = max(slack, measured_slack)
        recall = float(pair_counts[slacks <= slack].sum() / pair_counts.sum())
    min_core_cosine = math.cos(_core_radius(min_cosine))
    centres = find_dense_centres(
        normalized[:_TRIAL_ROWS], min_core_cosine, _CORE_MEMBERS
    )
    return Index(grid, float(slack), recall, centres, min_cosine)


def _codebook_sizes(rows: int, dimension: int, max_sample_rows: int) -> tuple[int, int]:
    """Return the sizes of the first and second codebooks.

    A smaller first codebook reduces shuffle volume, as long as each strip still fits in a block.
    """
    max_size = math.ceil(max_sample_rows / _SAMPLE_ROWS_PER_CODE)
    first_size = min(
        max_size, math.ceil(max(rows**0.25, rows * dimension / BLOCK_VALUES))
    )
    return first_size, min(max_size, max(2, math.ceil(rows / first_size / CELL_ROWS)))


def _measure_required_slack(
    vectors: DataFrame, queries: pyarrow.Table, grid: Grid, min_cosine: float
) -> tuple[numpy.ndarray, numpy.ndarray]:
    """Compare the queries with all rows and return each required slack and its true-pair count."""
    normalized_queries = unit_vectors(queries["vector"], grid.dimension)
    query_keys = queries["key"].to_numpy()
    query_nodes = queries["node"].to_numpy()

    def count_pairs_by_slack(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        placement = grid.place(normalized_queries)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                normalized = unit_vectors(block["vector"], grid.dimension)
                is_match = normalized_queries @ normalized.T >= min_cosine
                is_match &= query_keys[:, None] == block["key"].to_numpy()
                is_match &= query_nodes[:, None] != block["node"].to_numpy()
                query_idx, row_idx = is_match.nonzero()
                matched_rows, row_idx = numpy.unique(row_idx, return_inverse=True)
                slacks = required_slack(
                    placement, query_idx, grid.place(normalized[matched_rows]), row_idx
                )
                histogram = numpy.unique(
                    numpy.ceil(slacks / _SLACK_STEP), return_counts=True
                )
                yield pyarrow.record_batch(list(histogram), ["steps", "pairs"])

    partial_counts = vectors.drop("digest").mapInArrow(
        count_pairs_by_slack, "steps double, pairs bigint"
    )
    steps, pair_counts = partial_counts.groupBy("steps").sum("pairs").toArrow().columns
    return steps.to_numpy() * _SLACK_STEP, pair_counts.to_numpy()


def _route_vectors(vectors: DataFrame, index: Index) -> DataFrame:
    @arrow_udf("cell bigint, core bigint, visits array<bigint>")
    def route(batches: Iterator[pyarrow.Array]) -> Iterator[pyarrow.Array]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                yield index.route(batch.slice(start, BLOCK_ROWS))

    return (
        vectors.withColumn("route", route("vector"))
        .select("*", "route.*")
        .drop("route")
    )


def _find_links_in_lists(routed: DataFrame, index: Index, store: Store) -> DataFrame:
    """Find links by probing the inverted lists.

    Each vector is shuffled once per strip it probes, along with the ids of its lists in that strip.
    """
    cells_per_strip = len(index.grid.second)
    min_cosine = index.min_cosine

    def get_strip_id(list_id: Column) -> Column:
        return floor(list_id / cells_per_strip)

    def explode_by_strip(lists: Column, is_probe: bool) -> DataFrame:
        strips = explode(array_distinct(transform(lists, get_strip_id)))
        strip_lists = F.filter(
            lists, lambda list_id: get_strip_id(list_id) == col("strip")
        )
        new_columns = {"lists": strip_lists, "is_probe": lit(is_probe)}
        return (
            routed.withColumn("strip", strips)
            .withColumns(new_columns)
            .drop("digest", "visits")
        )

    assigned_list = array(col("cell") + col("core") * index.grid.cell_count)
    return compare_in_tiles(
        explode_by_strip(assigned_list, False).union(
            explode_by_strip(col("visits"), True)
        ),
        ["group", "length", "strip"],
        col("length") / BLOCK_VALUES,
        lambda probes, members: _verify_tile_links(probes, members, min_cosine),
        "node bigint, links bigint, a bigint, b bigint",
        store,
    )


def _verify_tile_links(
    probes: pyarrow.Table, members: pyarrow.Table, min_cosine: float
) -> pyarrow.Table:
    """Return a link count and one connectivity-preserving edge per linked vector in a tile."""
    tile = pyarrow.concat_tables([probes, members])
    normalized = unit_vectors(tile["vector"], tile["length"][0].as_py())
    nodes, ids, copies, cells = (
        tile[name].to_numpy() for name in ("node", "id", "copies", "cell")
    )
    link_counts = numpy.zeros(len(tile), numpy.int64)
    roots = numpy.arange(len(tile))
    for probe_rows, member_rows in _iter_probe_blocks(
        tile["lists"].combine_chunks(), len(probes)
    ):
        a, b = (
            normalized[probe_rows] @ normalized[member_rows].T >= min_cosine
        ).nonzero()
        a, b = probe_rows[a], member_rows[b]
        # Vectors in the same cell probe each other, so keep only one direction of each pair.
        is_canonical = (cells[a] < cells[b]) | (nodes[a] < nodes[b])
        a, b = a[is_canonical], b[is_canonical]
        numpy.add.at(link_counts, a, copies[b])
        numpy.add.at(link_counts, b, copies[a])
        if (roots[a] != roots[b]).any():
            roots = min_reachable_nodes(len(tile), roots[a], roots[b])[roots]
    columns = [nodes, link_counts, ids, ids[roots]]
    return pyarrow.table(columns, ["node", "links", "a", "b"]).filter(link_counts > 0)


def _iter_probe_blocks(
    lists: pyarrow.ListArray, probe_count: int
) -> Iterator[tuple[numpy.ndarray, ...]]:
    """Yield each inverted list's probe row indices in blocks, paired with all its member rows.

    The first ``probe_count`` rows are probes and the rest are members.
    """
    list_ids = lists.flatten().to_numpy()
    order = numpy.argsort(list_ids)
    rows = lists.value_parent_indices().to_numpy()[order]
    for list_rows in numpy.split(
        rows, numpy.flatnonzero(numpy.diff(list_ids[order])) + 1
    ):
        probe_rows = list_rows[list_rows < probe_count]
        member_rows = list_rows[list_rows >= probe_count]
        if len(member_rows):
            block_size = math.ceil(_COSINES_AT_ONCE / len(member_rows))
            for start in range(0, len(probe_rows), block_size):
                yield probe_rows[start : start + block_size], member_rows


def _find_links_in_cores(routed: DataFrame, store: Store) -> DataFrame:
    members = routed.filter(col("core") > 0)
    keys = ["group", "length", "core"]
    core_stats = members.groupBy(*keys).agg(
        F.sum("copies").alias("rows"), F.min("id").alias("least")
    )
    joined = members.join(broadcast_if_small(store(core_stats)), keys)
    return joined.select("node", col("rows") - col("copies"), "id", "least")
