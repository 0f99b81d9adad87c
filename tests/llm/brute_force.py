"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def near_duplicates(
    texts: Mapping[int, str | None], shingle_size: int, min_jaccard_pct: int = 80
) -> list[tuple]:
    """Cluster texts by Jaccard similarity into (ID, shingle count, component ID, kept) rows."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index, edges = defaultdict(list), []
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= min_jaccard_pct * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    roots = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def find_embedding_duplicates(rows: list[tuple], min_cosine: float) -> list[tuple]:
    """Cluster vectors by cosine similarity into (ID, edge count, component ID, kept) rows.

    Input rows are (ID, vector, group) tuples and must have unique IDs.
    """
    groups = defaultdict(dict)
    for vec_id, vector, group in rows:
        values = numpy.array(vector or [], float)
        if group is not None and numpy.isfinite(values).all() and values.any():
            groups[group, len(values)][vec_id] = values / numpy.linalg.norm(values)
    edges = []
    for unit_vectors in groups.values():
        vec_ids, matrix = list(unit_vectors), numpy.array(list(unit_vectors.values()))
        similar_pairs = numpy.argwhere(numpy.triu(matrix @ matrix.T >= min_cosine, 1))
        edges += [(vec_ids[a], vec_ids[b]) for a, b in similar_pairs]
    degrees = Counter(node for edge in edges for node in edge)
    roots = find_connected_components((vec_id for vec_id, _, _ in rows), edges)
    return [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]
