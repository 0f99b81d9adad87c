"""Chat formatting with round-trip validation, using only built-in DataFrame functions.

Every turn is rendered, parsed back and compared with its source. If they differ because the
content collides with template markers, the turn is rendered at the next escape level:

0. nothing is escaped;
1. the first character of each control string becomes a character reference such as ``&#60;``, as
   does the ``&`` of any such reference already in the content;
2. every occurrence of those characters is escaped, which handles markers that overlap or span
   the boundary between content and template.

This leaves ordinary text unchanged and prevents content from opening or closing a turn.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count_if,
    floor,
    left,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

ESCAPE_LEVELS = range(3)
_ESCAPE_CHARACTERS = "&#;0123456789"
_BLOCK_CHARS = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format of ``start + role + separator + text + end + after``. Defaults to ChatML.

    ``reserved`` lists additional strings that a tokenizer would treat as control tokens.
    """

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>"
    after: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        if any(
            marker[:1] in _ESCAPE_CHARACTERS
            for marker in (*self.controls, self.separator)
        ):
            raise ValueError(
                f"a marker can neither be empty nor begin with {_ESCAPE_CHARACTERS}"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """Control strings that must not appear in a rendered role or text."""
        return self.start, self.end, *self.reserved

    @property
    def _references(self) -> dict[str, str]:
        """Mapping from each escapable character to its character reference, with ``&`` last."""
        first_chars = [marker[0] for marker in (*self.controls, self.separator, "&")]
        return {char: f"&#{ord(char)};" for char in first_chars}

    def render(self, role: Column, text: Column, level: int) -> Column:
        """Render a turn as a struct of ``head`` and ``body``, to be passed to :meth:`close`."""
        role = self._escape(role, (*self.controls, self.separator), level)
        head = concat(lit(self.start), role, lit(self.separator))
        return struct(
            head.alias("head"), self._escape(text, self.controls, level).alias("body")
        )

    def close(self, turn: Column) -> Column:
        """Return the full text of a rendered turn, including its end marker."""
        return concat(turn["head"], turn["body"], lit(self.end + self.after))

    def _escape(self, content: Column, markers: Sequence[str], level: int) -> Column:
        if level == 0:
            return content
        references = self._references
        for reference in reversed(references.values()):
            content = replace(
                content, lit(reference), lit(references["&"] + reference[1:])
            )
        for marker in (
            markers if level == 1 else dict.fromkeys(marker[0] for marker in markers)
        ):
            content = replace(
                content, lit(marker), lit(references[marker[0]] + marker[1:])
            )
        return content

    def unescape(self, content: Column) -> Column:
        """Unescape content that was escaped at any level."""
        for char, reference in self._references.items():
            content = replace(content, lit(reference), lit(char))
        return content

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``.

        Malformed turns are null. The result is null unless the text begins with the start marker.
        """
        suffix = self.end + self.after
        separator = lit(self.separator)

        def strip_suffix(chunk: Column) -> Column:
            return when(
                chunk.endswith(suffix), left(chunk, length(chunk) - len(suffix))
            )

        def parse_turn(content: Column) -> Column:
            is_valid = contains(content, separator)
            for control in self.controls:
                is_valid &= ~content.contains(control)
            role = substring_index(content, self.separator, 1)
            text = substr(content, length(role) + len(self.separator) + 1)
            fields = self.unescape(role).alias("role"), self.unescape(text).alias(
                "text"
            )
            return when(is_valid, struct(*fields))

        chunks = split(
            substr(formatted, lit(len(self.start) + 1)), re.escape(self.start)
        )
        turns = transform(transform(chunks, strip_suffix), parse_turn)
        return when(formatted.startswith(self.start), turns)


CHATML = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation.

    The result has ``conv_id``, ``part``, ``formatted``, ``loss_spans``, ``n_escaped`` and
    ``verified``. A loss span holds the zero-based ``start`` and the ``length``, in code points, of
    the text of a turn whose role is in ``loss_roles``. ``verified`` is true if all of ``formatted``
    parses back to its source turns. Set ``turns_per_part`` to split long conversations by turn
    number into parts that separate tasks can assemble; otherwise ``part`` is 0.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null ID form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    role, text = col("role"), col("text")
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("bigint")
    )
    source_df = turns_df.select(
        "conv_id",
        part.alias("part"),
        "turn",
        coalesce(role, lit("")).alias("role"),
        coalesce(text, lit("")).alias("text"),
    )

    def try_render(level: int) -> Column:
        rendered = template.render(role, text, level)
        parsed = template.parse(template.close(rendered))
        return when(parsed == array(struct(role, text)), rendered)

    error = raise_error("the template's markers cannot be told apart from each other")
    rendered_df = source_df.withColumn(
        "rendered", coalesce(*map(try_render, ESCAPE_LEVELS), error)
    )
    rendered_df = rendered_df.withColumns(
        {
            "is_escaped": col("rendered") != template.render(role, text, 0),
            "source_hash": xxhash64(role, text),
        }
    )

    body_chars = length("rendered.body").cast("bigint")
    suffix_chars = len(template.end + template.after)
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(asc_nulls_last("turn"), role, "rendered.body")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn_end = F.sum(length("rendered.head") + body_chars + suffix_chars).over(
        running_window
    )
    offsets_df = rendered_df.withColumn("start", turn_end - suffix_chars - body_chars)
    span = when(role.isin(*loss_roles), struct("start", body_chars.alias("length")))
    piece = struct(
        "start", template.close(col("rendered")).alias("text"), "source_hash"
    )
    conversations_df = offsets_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        sort_array(collect_list(span)).alias("loss_spans"),
        count_if("is_escaped").alias("n_escaped"),
    )
    parsed_hashes = transform(
        template.parse(col("formatted")),
        lambda turn: xxhash64(turn["role"], turn["text"]),
    )
    return conversations_df.withColumn(
        "formatted", array_join("pieces.text", "")
    ).select(
        "conv_id",
        "part",
        "formatted",
        "loss_spans",
        "n_escaped",
        parsed_hashes.eqNullSafe(col("pieces.source_hash")).alias("verified"),
    )


def audit_formatted_conversations(
    df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Audit the output of :func:`format_conversations` using only its text and loss spans.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` are the hash and length of the unescaped loss span text.
    """

    def extract_loss_text(blocks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_block = floor(span["start"] / _BLOCK_CHARS).cast("int") + 1
            block_count = floor(span["length"] / _BLOCK_CHARS).cast("int") + 2
            block_text = array_join(F.slice(blocks, first_block, block_count), "")
            return substr(block_text, span["start"] % _BLOCK_CHARS + 1, span["length"])

        return array_join(
            transform(transform("loss_spans", extract_span), template.unescape), ""
        )

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    # Seeking to a code point scans from the start of the string, so look up spans in short blocks.
    # A lambda argument is evaluated once; a column would be inlined and recomputed for each span.
    blocks = regexp_extract_all("formatted", lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    loss_text = transform(array(blocks), extract_loss_text)[0]
    parsed_df = df.withColumns(
        {"turns": template.parse(col("formatted")), "loss": loss_text}
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "n_escaped",
        "verified",
    )
