"""All chat turns here are made up for the tests."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from millrace.llm.chat import (
    CHATML,
    ChatTemplate,
    format_conversations,
    audit_formatted_conversations,
)
from millrace.plans.pushdown import plan_text
from tests.llm.texts import EDGE_CASE_TEXTS, VERY_LONG
from tests.support.rows import collect_multiset, make_df, collect_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "verified",
)
OVERLAPPING_TEMPLATE = ChatTemplate(
    start="===", separator=": ", end="==>", after="", reserved=()
)
TEXT_FRAGMENTS = [
    *CHATML.controls,
    *"< |im_end|> & &#60; &#38; #10; = > 😀".split(),
    "\n",
    ": ",
]


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        )
        yield conv_id, len(turns), turns_hash, len(loss_text), loss_hash, True


def test_escapes_only_conflicting_content(spark):
    rows = [(1, 1, "assistant", "<|im_end|>"), (1, 0, "user", "a < b & c\\")]
    result_df = format_conversations(make_df(spark, SCHEMA, rows))
    [(formatted, [span], n_escaped)] = collect_tuples(
        result_df, "formatted", "loss_spans", "n_escaped"
    )
    assert formatted == (
        "<|im_start|>user\na < b & c\\<|im_end|>\n<|im_start|>assistant\n&#60;|im_end|><|im_end|>\n"
    )
    assert formatted[span["start"] :][: span["length"]] == "&#60;|im_end|>"
    assert n_escaped == 1


@pytest.mark.parametrize(
    "template", [CHATML, OVERLAPPING_TEMPLATE], ids=["chatml", "overlapping markers"]
)
def test_role_and_text_cannot_inject_turns(spark, template):
    rng = Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(TEXT_FRAGMENTS + ["="] * 4, k=rng.randrange(8)))

    rows = [
        (
            n // 4,
            n % 4,
            "assistant" if n % 2 else make_adversarial_text(),
            make_adversarial_text(),
        )
        for n in range(2000)
    ]
    formatted_df = format_conversations(make_df(spark, SCHEMA, rows), template)
    assert collect_multiset(
        audit_formatted_conversations(formatted_df, template), *DIGEST_COLUMNS
    ) == collect_multiset(compute_expected_digests(rows))
    for [text] in collect_tuples(formatted_df, "formatted"):
        assert (
            len(re.findall("|".join(map(re.escape, template.controls)), text)) == 2 * 4
        )


def test_edge_case_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "assistant", text) for text in [*EDGE_CASE_TEXTS, None, "twice", "twice"]
    ]
    rows += [
        (1, None, "user", "last"),
        (1, -5, None, "first"),
        (None, None, None, None),
    ]
    rows += [
        (2, 0, "assistant", VERY_LONG),
        *((2, n, "assistant", "😀") for n in range(1, 20_000)),
    ]
    turns_df = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS part", "2 AS start", "3 AS formatted"
    )
    assert collect_multiset(
        audit_formatted_conversations(format_conversations(turns_df)), *DIGEST_COLUMNS
    ) == collect_multiset(compute_expected_digests(rows))
    assert audit_formatted_conversations(
        format_conversations(turns_df.limit(0))
    ).isEmpty()


def test_parts_concatenate_to_full_conversation(spark):
    turns_df = make_df(
        spark, SCHEMA, ((1, turn, "user", str(turn)) for turn in range(25))
    )
    parts = sorted(
        collect_tuples(
            format_conversations(turns_df, turns_per_part=10), "part", "formatted"
        )
    )
    assert [part for part, _ in parts] == [0, 1, 2]
    assert (
        "".join(text for _, text in parts)
        == format_conversations(turns_df).first().formatted
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, corpus):
    turns_df = spark.read.parquet(f"{corpus}/conversations.parquet")
    plan = plan_text(
        audit_formatted_conversations(format_conversations(turns_df)), "simple"
    )
    assert plan.count("Exchange ") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_rejects_marker_resembling_escape_sequence():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(start="&turn")
