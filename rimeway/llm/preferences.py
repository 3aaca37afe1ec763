"""Format chosen/rejected conversation pairs for preference training."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from rimeway.scratch import materialize

SIDES = ("chosen", "rejected")
_PART_KEYS = ["conv_id", "stretch"]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `start`, the role, a newline, the text, `end` and a newline.

    Markers inside a role or text are escaped with a space after their first character, to prevent
    turn injection. The loss mask covers the text and end marker of each `trained_role` turn.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.start), turn["role"], lit("\n"))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.end))

    def defused(self, content: Column) -> Column:
        escape_patterns = (
            f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})"
            for m in (self.start, self.end)
        )
        has_marker = content.contains(self.start) | content.contains(self.end)
        return when(
            has_marker, regexp_replace(content, "|".join(escape_patterns), " ")
        ).otherwise(content)

    def render(self, turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat(self.header(turn), self.body(turn), lit("\n"))
        )
        return array_join(lines, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss spans of `render(turns)` as zero-based [`start`, `end`) code point offsets."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self.header(turn))
            end = start + length(self.body(turn))
            span = struct(start.alias("start"), end.alias("end"))
            appended_spans = array_append(acc["spans"], span)
            spans = when(turn["role"] == self.trained_role, appended_spans).otherwise(
                acc["spans"]
            )
            return struct((end + 1).alias("length"), spans.alias("spans"))

        initial_state = struct(lit(0), array())
        initial_state = initial_state.cast(
            "struct<length: int, spans: array<struct<start: int, end: int>>>"
        )
        return aggregate(turns, initial_state, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Split each pair of conversations into their shared `prompt` and two masked completions.

    Both inputs have one row per turn: `conv_id` (the pairing key), `turn`, `role` and `text`. The
    prompt is the longest common prefix of turns, compared by role and text. The result has
    `conv_id`, `part`, `prompt_turns`, `prompt`, the completions `chosen` and `rejected`, their loss
    spans `chosen_mask` and `rejected_mask`, and `trainable` (true if both masks are non-empty).

    A pair normally produces one row, with part 0. If it spans more than `turns_per_part` turn
    numbers, or has far more rows than turn numbers, it is split into parts that concatenate to the
    full texts. This avoids collecting an arbitrarily long conversation into a single row.

    Turns are sorted by number, nulls first, then by content. Rows are deduplicated. A null text
    becomes empty, a null role becomes `missing_role`, and rows with a null `conv_id` are dropped.
    Identical conversations go entirely into the prompt; if one side is missing, the prompt is
    empty. Other columns are ignored.
    """
    turns = _normalize_turns(chosen, "chosen", template).union(
        _normalize_turns(rejected, "rejected", template)
    )
    turns = _bucket_turns(turns, turns_per_part)

    # Detect divergence in earlier parts from hashes, so the texts are shuffled only once.
    part_window = Window.partitionBy("conv_id").orderBy("stretch")
    has_diverged = col("common") < greatest(*map(size, SIDES))
    part_metadata = _align_turns(turns.withColumn("text", sha2("text", 256))).select(
        *_PART_KEYS,
        (row_number().over(part_window) - 1).alias("part"),
        F.max(has_diverged)
        .over(part_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("forked"),
    )

    pairs = _align_turns(turns).join(
        part_metadata.filter("part > 0"), _PART_KEYS, "left"
    )
    pairs = pairs.withColumn("common", when(col("forked"), 0).otherwise(col("common")))
    completions = {side: F.slice(side, col("common") + 1, size(side)) for side in SIDES}
    formatted = pairs.select(
        "conv_id",
        zeroifnull("part").alias("part"),
        col("common").alias("prompt_turns"),
        template.render(F.slice("chosen", 1, col("common"))).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in SIDES),
    )
    return formatted.withColumn(
        "trainable", least(*(size(f"{s}_mask") for s in SIDES)) > 0
    )


def _normalize_turns(turns: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").cast("bigint").alias("turn"),
        template.defused(coalesce("role", lit(template.missing_role))).alias("role"),
        template.defused(coalesce("text", lit(""))).alias("text"),
        lit(side).alias("side"),
    )


def _bucket_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the bucket key `stretch`: a block of turn numbers, split by number and hash if oversized."""
    turns = turns.withColumn(
        "block", greatest(expr(f"turn div {turns_per_part}"), lit(0))
    )
    turn_hash = xxhash64("turn", "role", "text")
    block_sizes = turns.groupBy("conv_id", "block").agg(
        count_distinct(turn_hash).alias("size")
    )
    oversized_blocks = materialize(block_sizes.filter(col("size") > 2 * turns_per_part))
    sub_bucket = struct(
        "turn", pmod(turn_hash, expr(f"size div {turns_per_part}")).alias("lane")
    )
    bucket = struct("block", when(col("size").isNotNull(), sub_bucket).alias("finer"))
    return turns.join(oversized_blocks, ["conv_id", "block"], "left").withColumn(
        "stretch", bucket
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per part, with their common prefix length as `common`."""
    turn = struct("turn", "role", "text")
    collected_turns = turns.groupBy(*_PART_KEYS).agg(
        *(sort_array(collect_set(when(col("side") == s, turn))).alias(s) for s in SIDES)
    )

    def turns_differ(left: Column, right: Column) -> Column:
        return ~(
            left["role"].eqNullSafe(right["role"])
            & left["text"].eqNullSafe(right["text"])
        )

    first_difference = array_position(
        array_append(zip_with(*SIDES, turns_differ), True), True
    )
    return collected_turns.withColumn("common", (first_difference - 1).cast("int"))
