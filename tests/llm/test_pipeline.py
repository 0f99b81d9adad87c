import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from millrace.llm import queries
from millrace.storage.folders import save
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support.rows import collect_multiset, collect_tuples, values

STAGES = dict(corpus_pipeline.STAGES)
LEAST, GREATEST = -(2**63), 2**63 - 1


def test_each_stage_processes_previous_stage_output(spark, corpus, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, documents_df, data_dir):
            assert documents_df.columns == [
                "doc_id",
                "text",
                "lang",
                "source",
                "n_chars",
            ]
            stage_inputs.append(collect_tuples(documents_df, "doc_id", "text"))
            return stage(session, documents_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in STAGES.items()],
    )
    encoded = collect_tuples(
        corpus_pipeline.run(spark, corpus), "doc_id", "piece_ids", "round_trip"
    )
    _, non_toxic, exact_deduped, near_deduped, mixed = stage_inputs

    labels = collect_tuples(queries.LABELS.read(spark, corpus), "doc_id", "toxic")
    confusion_matrix = collect_multiset(
        (toxic, doc_id in dict(non_toxic)) for doc_id, toxic in labels
    )
    assert confusion_matrix[0, False] <= 0.01 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] <= 0.2 * confusion_matrix[1, False]
    assert collect_multiset(exact_deduped) == collect_multiset(
        {text: (doc_id, text) for doc_id, text in sorted(non_toxic)}.values()
    )
    reference_rows = brute_force.near_duplicates(dict(exact_deduped), 5)
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(
        doc_id for doc_id, *_, kept in reference_rows if kept
    )
    assert (
        set(mixed) < set(near_deduped)
        and 1 < max(collect_multiset(mixed).values()) <= 3
    )
    encode = SentencePieceProcessor(model_proto=queries.piece_model().content).encode
    assert sorted(encoded) == sorted(
        (doc_id, encode(text), True) for doc_id, text in mixed
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [LEAST, 1, 2, 3, 4, 5, 5, 6, 6, GREATEST, None, None]),
        ("exact_dedup", [LEAST, 2, 3, 5, 6, 6, GREATEST, None]),
        ("near_dedup", [LEAST, 1, 2, 3, 4, 6, None, None]),
    ],
)
def test_filter_stage_keeps_expected_edge_case_rows_unchanged(
    spark, corpus, odd_documents, name, kept
):
    output_rows = collect_tuples(STAGES[name](spark, odd_documents, corpus))
    assert collect_multiset(output_rows) <= collect_multiset(EDGE_CASE_ROWS)
    assert collect_multiset(doc_id for doc_id, *_ in output_rows) == collect_multiset(
        kept
    )


def test_mixes_and_encodes_edge_case_rows(spark, corpus, odd_documents):
    mixed_df = STAGES["mixing"](spark, odd_documents, corpus)
    assert mixed_df.columns == odd_documents.columns
    assert collect_multiset(mixed_df.filter("NOT source <=> 'c'")) == collect_multiset(
        EDGE_CASE_ROWS[:-2] * 3
    )
    encoded_df = STAGES["sentencepiece"](spark, odd_documents, corpus)
    assert values(encoded_df, "round_trip") == [True] * len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_empty_result(spark, corpus, out, name):
    empty_df = save(queries.DOCUMENTS.read(spark, corpus).limit(0), f"{out}/before")
    assert save(STAGES[name](spark, empty_df, corpus), f"{out}/after").isEmpty()
