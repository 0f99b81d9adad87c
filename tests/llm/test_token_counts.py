from random import Random

import pytest
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.token_counts import count_tokens
from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_TEXTS
from tests.support.rows import collect_multiset, make_df, collect_tuples

# Fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "'",
    "ll",
    "s",
    "word",
    "É",
    "12",
    "!",
    "😀",
    "<|endoftext|>",
]


def make_reference_counter(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_corpus_token_counts_match_reference_tokenizer(spark, corpus, tokenizers):
    reference_count = make_reference_counter(tokenizers / queries.BYTE_TOKENIZER)
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        for doc_id, text in collect_tuples(
            queries.DOCUMENTS.read(spark, corpus), "doc_id", "text"
        )
        for n_tokens in [reference_count(text)]
    ]
    assert collect_multiset(queries.token_counts(spark, corpus)) == collect_multiset(
        expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(("chunk", "overlap"), [(9, 1), (50, 40), (100_000, 256)])
def test_chunking_does_not_change_token_counts(spark, tokenizers, name, chunk, overlap):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=count)) for count in range(200)),
    ]
    documents_df = make_df(spark, "text string", zip(texts)).coalesce(1)
    counts_df = count_tokens(documents_df, tokenizers / name, chunk, overlap)
    assert collect_multiset(counts_df) == collect_multiset(
        zip(texts, map(make_reference_counter(tokenizers / name), texts), strict=True)
    )


def test_counts_tokens_for_every_edge_case_row(odd_documents, no_documents, tokenizers):
    path = tokenizers / queries.BYTE_TOKENIZER
    counts_df = count_tokens(odd_documents, path)
    reference_count = make_reference_counter(path)
    assert counts_df.columns == odd_documents.columns
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == collect_multiset(
        (row[0], reference_count(row[1])) for row in EDGE_CASE_ROWS
    )
    assert count_tokens(no_documents, path).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tokenizers):
    path = tokenizers / queries.BYTE_TOKENIZER
    counts_df = count_tokens(spark.sql("SELECT CAST(X'61FF' AS STRING) AS text"), path)
    assert collect_tuples(counts_df, "n_tokens") == [
        (make_reference_counter(path)("a�"),)
    ]
