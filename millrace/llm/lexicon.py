"""Fuzzy matching of words against a lexicon.

A Levenshtein automaton is intersected with the trie of all terms: each product state is the set of
trie nodes reachable from the input so far, each with its minimum edit count. The product is
determinized once, so matching costs one table lookup per letter regardless of the number of terms,
and most words are rejected after their third letter.

An edit is an insertion, deletion, substitution or adjacent transposition (Schulz and Mihov, "Fast
string correction with Levenshtein automata", 2002).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy

# Leetspeak digits and symbols substituted for letters to evade filters. They do not count as edits.
LOOKALIKES = dict(zip("013457@$!", "oieastasi", strict=True))

_DEAD, _START = 0, 1


class Term(NamedTuple):
    """A lowercase word and its maximum edit distance. A stem matches with any suffix."""

    text: str
    max_edits: int = 0
    is_stem: bool = False


@dataclass(eq=False)
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    # The maximum edit distance allowed by any term in this subtree.
    max_edits: int = 0
    # For a stem, the wildcard node that consumes any suffix.
    any_ending: _Node | None = None
    # Transpositions: maps a letter read one position early to the node expecting the skipped one.
    swaps: dict[str, _Node] = field(default_factory=dict)
    is_mid_swap: bool = False


_EditsByNode = dict[_Node, int]


@dataclass(frozen=True)
class Automaton:
    """A DFA: transitions by state and letter, plus each state's accepted term and edit count."""

    letter_numbers: numpy.ndarray
    transitions: numpy.ndarray
    terms: numpy.ndarray
    edits: numpy.ndarray

    def match(
        self, codes: numpy.ndarray, starts: numpy.ndarray, ends: numpy.ndarray
    ) -> tuple[numpy.ndarray, numpy.ndarray]:
        """Return the term index (-1 if none) and edit count for each word ``codes[start:end]``.

        If several terms match, choose the one with the fewest edits, then the lowest index.
        """
        final_states = numpy.full(len(starts), _DEAD)
        words, cursors = numpy.arange(len(starts)), starts
        states = numpy.full(len(starts), _START)
        while len(words):
            letter_ids = self.letter_numbers.take(codes[cursors], mode="clip")
            states = self.transitions[states, letter_ids]
            cursors = cursors + 1
            done = cursors == ends
            final_states[words[done]] = states[done]
            live = numpy.flatnonzero(~done & (states != _DEAD))
            words = words[live]
            cursors = cursors[live]
            ends = ends[live]
            states = states[live]
        return self.terms[final_states], self.edits[final_states]


def compile_lexicon(terms: Sequence[Term]) -> Automaton:
    """Build the deterministic product of the Levenshtein automaton and the trie of ``terms``."""
    spellings = [term.text.translate(str.maketrans(LOOKALIKES)) for term in terms]
    alphabet = {
        letter: index for index, letter in enumerate(sorted({*"".join(spellings)}), 1)
    }
    start_state: _EditsByNode = {}
    _add_deletion_closure(start_state, _build_trie(terms, spellings), 0)

    states: list[_EditsByNode] = [{}, start_state]
    state_ids = {frozenset(state.items()): index for index, state in enumerate(states)}

    def intern_state(state: _EditsByNode) -> int:
        state_id = state_ids.setdefault(frozenset(state.items()), len(states))
        if state_id == len(states):
            states.append(state)
        return state_id

    rows, accepted = [], []
    for state in states:
        default_state, next_states = _compute_transitions(state)
        rows.append(
            numpy.full(len(alphabet) + 1, intern_state(default_state), numpy.int32)
        )
        for letter, next_state in next_states.items():
            rows[-1][alphabet[letter]] = intern_state(next_state)
        candidates = (
            (edits, term) for node, edits in state.items() for term in node.terms
        )
        matches = (
            (edits, term)
            for edits, term in candidates
            if edits <= terms[term].max_edits
        )
        accepted.append(min(matches, default=(0, -1)))

    alphabet |= {
        symbol: alphabet.get(letter, 0) for symbol, letter in LOOKALIKES.items()
    }
    letter_ids = numpy.zeros(ord(max(alphabet)) + 2, numpy.int32)
    letter_ids[[*map(ord, alphabet)]] = [*alphabet.values()]
    edits, term_ids = numpy.array(accepted, numpy.int32).T
    return Automaton(letter_ids, numpy.array(rows), term_ids, edits)


def _build_trie(terms: Sequence[Term], spellings: Sequence[str]) -> _Node:
    root = _Node(max_edits=max((term.max_edits for term in terms), default=0))
    for term_id, (term, spelling) in enumerate(zip(terms, spellings, strict=True)):
        node, path = root, [root]
        for letter in spelling:
            node = node.children.setdefault(letter, _Node())
            node.max_edits = max(node.max_edits, term.max_edits)
            path.append(node)
        for index, (first_letter, second_letter) in enumerate(pairwise(spelling)):
            swap = path[index].swaps.setdefault(second_letter, _Node(is_mid_swap=True))
            swap.children[first_letter] = path[index + 2]
            swap.max_edits = max(swap.max_edits, term.max_edits)
        node.terms.append(term_id)
        if term.is_stem and node.any_ending is None:
            node.any_ending = _Node(terms=[term_id], max_edits=term.max_edits)
            node.any_ending.any_ending = node.any_ending
    return root


def _add_deletion_closure(state: _EditsByNode, node: _Node, edits: int) -> None:
    """Add ``node`` to ``state``, along with the descendants reachable by deleting letters."""
    if edits <= node.max_edits and edits < state.get(node, edits + 1):
        state[node] = edits
        if edits < node.max_edits and not node.is_mid_swap:
            for child in node.children.values():
                _add_deletion_closure(state, child, edits + 1)


def _compute_transitions(
    state: _EditsByNode,
) -> tuple[_EditsByNode, dict[str, _EditsByNode]]:
    """Return the default next state and the next state for each letter that continues a term."""
    default_state: _EditsByNode = {}
    matches = defaultdict(list)
    for node, edits in state.items():
        if node.any_ending:
            _add_deletion_closure(default_state, node.any_ending, edits)
        for letter, child in node.children.items():
            matches[letter].append((child, edits))
        if edits < node.max_edits and not node.is_mid_swap:
            for target in (node, *node.children.values()):
                _add_deletion_closure(default_state, target, edits + 1)
            for letter, swap in node.swaps.items():
                matches[letter].append((swap, edits + 1))
    next_states = {letter: default_state.copy() for letter in matches}
    for letter, children in matches.items():
        for child, edits in children:
            _add_deletion_closure(next_states[letter], child, edits)
    return default_state, next_states
