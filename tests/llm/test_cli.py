import shlex

import pytest

from millrace.llm import queries
from millrace.llm.cli import main
from tests.support.rows import collect_multiset


@pytest.fixture
def run(spark, data_root, tokenizers, out):
    def run_command(command_template, expected_exit_code=0):
        paths = {"data": data_root / "sf0.001", "tokenizers": tokenizers, "out": out}
        assert main(shlex.split(command_template.format(**paths))) == expected_exit_code

    return run_command


@pytest.mark.parametrize(
    ("command", "table", "column"),
    [
        ("extract", "pages", "text"),
        ("drop-toxic --labels {data}/labels.parquet", "documents", "text"),
        ("drop-copies", "documents", "text"),
        ("mix --weights src0=2 src1=1 --budget 0.1", "documents", "text"),
        ("format-chats", "conversations", "loss_spans"),
        (
            "count-tokens --tokenizer {tokenizers}/byte_bpe_50k.json",
            "documents",
            "n_tokens",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_output(spark, run, out, command, table, column):
    run(f"{command} --input {{data}}/{table}.parquet --output {{out}}")
    assert spark.read.parquet(out).first()[column]


def test_encode_decode_round_trip(spark, run, data_root, out):
    model_option = f"--model {{tokenizers}}/{queries.PIECE_MODEL}"
    run(
        f"encode {model_option} --input {{data}}/documents.parquet --output {{out}}/ids"
    )
    run(f"decode {model_option} --input {{out}}/ids --output {{out}}/texts")
    documents_df = queries.DOCUMENTS.read(spark, str(data_root / "sf0.001"))
    assert collect_multiset(
        spark.read.parquet(f"{out}/texts"), *documents_df.columns
    ) == collect_multiset(documents_df)


def test_failure_returns_nonzero_exit_code(run):
    run("drop-near-copies --input {out}/missing", expected_exit_code=1)
