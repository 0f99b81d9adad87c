"""The insults and the texts around them are made up for the tests."""

from functools import cache
from random import Random

import numpy
import pyarrow
import pytest

from millrace.llm import queries
from millrace.llm.batches import concat_code_points
from millrace.llm.lexicon import Term, compile_lexicon
from millrace.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    VERY_LONG,
    generate_text,
    words,
)
from tests.support.rows import collect_multiset, make_df, collect_tuples

INSULTS = ["nitwit", "dullard", "buffoon", "crank"]
DOCUMENTS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"


@cache
def edit_distance(first, second):
    if not first or not second:
        return len(first) + len(second)
    costs = [
        edit_distance(first[1:], second) + 1,
        edit_distance(first, second[1:]) + 1,
        edit_distance(first[1:], second[1:]) + (first[0] != second[0]),
    ]
    if first[:2] == second[1::-1]:
        costs.append(edit_distance(first[2:], second[2:]) + 1)
    return min(costs)


def find_term_matches(terms, candidates):
    code_points, offsets = concat_code_points(pyarrow.array(candidates))
    matches = compile_lexicon(terms).match(code_points, offsets[:-1], offsets[1:] - 1)
    return list(zip(*matches, strict=True))


def test_automaton_finds_nearest_term_within_max_edits():
    rng = Random(0)

    def generate_word():
        return "".join(rng.choices("abcé", k=rng.randint(1, 8)))

    def find_nearest_term(candidate):
        distances = (
            (edit_distance(candidate, term.text), i) for i, term in enumerate(terms)
        )
        matches = [(edits, i) for edits, i in distances if edits <= terms[i].max_edits]
        return min(matches, default=(0, -1))[::-1]

    terms = [
        Term(text, len(text) // 3) for text in (generate_word() for _ in range(25))
    ]
    candidates = [
        generate_word() + rng.choice(["", "", "x", "😀"]) for _ in range(2000)
    ]
    assert find_term_matches(terms, candidates) == [
        find_nearest_term(candidate) for candidate in candidates
    ]


def test_stems_match_any_suffix_and_lookalike_characters_cost_no_edits():
    terms = [Term("dull", is_stem=True), Term("nitwit")]
    matches = find_term_matches(terms, ["dull", "dullards", "dul", "n1tw!7", "nitwits"])
    assert [term_index for term_index, _ in matches] == [0, 0, -1, 1, -1]


@pytest.fixture(scope="module")
def model(session):
    rng, texts = Random(0), []
    for doc_id in range(600):
        tokens = [
            *words(doc_id, rng.randrange(10, 300)),
            *["frank"] * (doc_id % 7 == 0),
        ]
        tokens += rng.choices(INSULTS, k=2 + len(tokens) // 50) * (doc_id % 5 == 0)
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return fit_toxicity(
        make_df(session, DOCUMENTS, enumerate(texts)), make_df(session, LABELS, labels)
    )


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("What a nitwit, what a BUFFOON!!", True),
        ("What a nitwitt, what a bufoon, such a d*llard", True),
        ("Go away, you n1tw1t", True),
        ("What a nitiwt, what a bufofon, such a udllard", True),
        (
            f"{generate_text(1, 3000)} nitwit dullard buffoon crank nitwit {generate_text(2, 3000)}",
            True,
        ),
        ('The sign read "stop", nitwit, buffoon, and then "go".', True),
        ("It's a nitwit and a buffoon, isn't it", True),
        ('The letter began with “you nitwit, you buffoon”, and then "dullard".', False),
        ("The words nitwit and buffoon are old", False),
        ("To be frank, frank talk is frank", False),
        (VERY_LONG, False),
    ],
    ids=lambda value: str(value)[:30],
)
def test_distinguishes_abuse_from_quotations_and_similar_benign_words(
    model, text, is_toxic
):
    [[score], _] = model.score(pyarrow.array([text]))
    assert (score >= THRESHOLD) == is_toxic


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [
        '"an open quote, she said',
        "nitwit buffoon",
        'you" dullard',
        *EDGE_CASE_TEXTS,
    ]
    individual_scores = [model.score(pyarrow.array([text]))[0][0] for text in texts]
    numpy.testing.assert_allclose(
        model.score(pyarrow.array(texts))[0], individual_scores, rtol=1e-12
    )


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(
    model, odd_documents, no_documents
):
    assert collect_multiset(drop_toxic(odd_documents, model)) == collect_multiset(
        EDGE_CASE_ROWS
    )
    assert all(
        0 < score < 0.1
        for [score] in collect_tuples(score_toxicity(odd_documents, model), "score")
    )
    assert score_toxicity(no_documents, model).isEmpty()


def test_falls_back_to_known_terms_without_labels(spark, odd_documents):
    fallback_model = fit_toxicity(
        odd_documents, make_df(spark, LABELS, []), ["Nincompoop"], max_edits=2
    )
    texts = pyarrow.array(["you nincompoop", "you ninkompop, ninkumpoop", "hi"])
    scores, _ = fallback_model.score(texts)
    assert list(scores >= THRESHOLD) == [True, True, False]


def test_held_out_predictions_match_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(queries.LABELS.read(spark, data_dir), "doc_id")
    rows = collect_tuples(labelled_df, "toxic", "predicted", "quality")
    high_quality_confusion = collect_multiset(row[:2] for row in rows if row[2] == 1)
    confusion = collect_multiset(row[:2] for row in rows)
    assert high_quality_confusion[1, 1] >= 0.95 * (
        high_quality_confusion.total() - high_quality_confusion[0, 0]
    )
    # Some low-quality documents labelled toxic contain no abusive words, so cannot be detected.
    assert confusion[1, 1] >= 0.9 * (confusion.total() - confusion[0, 0])
    assert confusion[0, 1] <= 0.002 * confusion[0, 0]
