"""Replace PII with keyed, format-preserving pseudonyms."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from rimeway.llm.privacy.feistel import let, permute
from rimeway.llm.privacy.formats import (
    TRAILING_GROUPS_PATTERN,
    CANDIDATE_START_PATTERN,
    PREFILTER_PATTERN,
    PiiFormat,
    standard_formats,
)

_PARTS_SCHEMA = "array<struct<kind: string, value: string>>"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, length: int>>"
# Matches up to 64 words. The last match in a text is always empty.
_CHUNK_PATTERN = "(?:[^ ]*+ ){0,63}+[^ ]*+ ?"


def pseudonymise_text(
    text: Column,
    key: str,
    formats: Sequence[PiiFormat] | None = None,
    inverse: bool = False,
) -> Column:
    """Return a struct of the pseudonymised `text` and its `spans` (`kind`, `start`, `length`).

    Every valid value matching `formats` (default: `standard_formats`) is permuted within its format
    using `key`. The mapping is one-to-one and consistent across documents, with no lookup table.
    Candidates that fail validation are left unchanged, like all other text, but a valid value that
    starts at one of their later words is still detected. With `inverse`, pseudonyms are mapped back
    to the original values; see `restore` for caveats.

    Span starts are zero-based code point offsets. Texts are scanned in full. Null and empty texts
    are returned unchanged with no spans. Query plans and event logs expose a digest that is
    equivalent to the key, so protect them as you would the key.
    """
    formats = formats or standard_formats()
    candidate_pattern = f"(?:{'|'.join(fmt.pattern for fmt in formats)})"
    segment_pattern = (
        f"{CANDIDATE_START_PATTERN}{candidate_pattern}{TRAILING_GROUPS_PATTERN}"
    )
    secret = hashlib.sha256(key.encode()).hexdigest()

    def build_parts(gap: Column, segment: Column) -> Column:
        parts = _scan(
            segment,
            candidate_pattern,
            lambda value: _replace_candidate(value, formats, secret, inverse),
        )
        return array_prepend(
            coalesce(parts, array().cast(_PARTS_SCHEMA)), _literal_part(gap)
        )

    def build_result(parts: Column) -> Column:
        joined_text = array_join(parts["value"], "")
        return struct(joined_text.alias("text"), _compute_spans(parts).alias("spans"))

    segments = regexp_extract_all(text, lit(segment_pattern), 0)
    pseudonymised = let(
        flatten(zip_with(split(text, segment_pattern), segments, build_parts)),
        build_result,
    )
    unchanged = struct(text.alias("text"), array().cast(_SPANS_SCHEMA).alias("spans"))
    return when(text.rlike(PREFILTER_PATTERN), pseudonymised).otherwise(unchanged)


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] | None = None
) -> DataFrame:
    """Apply `pseudonymise_text` to `text`, preserving all rows, other columns and their order."""
    return docs.withColumn("text", pseudonymise_text(col("text"), key, formats)["text"])


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] | None = None
) -> DataFrame:
    """Reverse `pseudonymise`, given the same key and formats.

    The round trip is exact unless a pseudonym is ambiguous. An abbreviated date may be restored in
    its full form, and a card number next to other digit groups may be restored incorrectly.
    """
    return docs.withColumn(
        "text", pseudonymise_text(col("text"), key, formats, True)["text"]
    )


def _literal_part(text: Column) -> Column:
    return struct(lit(None).cast("string").alias("kind"), text.alias("value"))


def _scan(
    segment: Column, candidate_pattern: str, replace: Callable[[Column], Column]
) -> Column:
    """Split a segment of any length into parts, scanning from left to right.

    Each step sees only the rest of the current chunk plus the whole next chunk. This limits copying
    while still allowing a value to cross a chunk boundary.
    """

    def scan_chunk(acc: Column, next_chunk: Column) -> Column:
        def advance(state: Column, _: Column) -> Column:
            in_current_chunk = F.length(state["rest"]) > F.length(next_chunk)
            return when(
                in_current_chunk, _consume_next_part(state, candidate_pattern, replace)
            ).otherwise(state)

        return aggregate(
            sequence(lit(0), 2 * regexp_count(acc["rest"], lit(" ")) + 1),
            _state(concat(acc["rest"], next_chunk), array().cast(_PARTS_SCHEMA)),
            advance,
            lambda chunk_state: _state(
                chunk_state["rest"], array_append(acc["parts"], chunk_state["parts"])
            ),
        )

    def finalize(final_state: Column) -> Column:
        return array_append(
            flatten(final_state["parts"]), _literal_part(final_state["rest"])
        )

    chunks = regexp_extract_all(segment, lit(_CHUNK_PATTERN), 0)
    initial_state = _state(lit(""), array().cast(f"array<{_PARTS_SCHEMA}>"))
    return aggregate(chunks, initial_state, scan_chunk, finalize)


def _state(remaining_text: Column, parts: Column) -> Column:
    return struct(remaining_text.alias("rest"), parts.alias("parts"))


def _consume_next_part(
    state: Column, candidate_pattern: str, replace: Callable[[Column], Column]
) -> Column:
    """Move the next token from `rest` to `parts`: a replaced valid value, or else a literal word."""
    remaining_text = state["rest"]

    def advance(consumed: Column, part: Column) -> Column:
        return _state(
            substr(remaining_text, F.length(consumed) + 1),
            array_append(state["parts"], part),
        )

    def consume_value_or_word(value: Column, part: Column) -> Column:
        word = regexp_extract(remaining_text, "^[^ ]* ?", 0)
        return when(
            part["kind"].isNull(), advance(word, _literal_part(word))
        ).otherwise(advance(value, part))

    candidate = regexp_extract(remaining_text, f"^{candidate_pattern}", 0)
    return let(
        candidate,
        lambda value: let(
            replace(value), lambda part: consume_value_or_word(value, part)
        ),
    )


def _replace_candidate(
    value: Column, formats: Sequence[PiiFormat], secret: str, inverse: bool
) -> Column:
    """Return a candidate's `kind` and replacement `value`; both are null if it is invalid."""

    def dispatch_by_kind(kind: Column, func: Callable[[PiiFormat], Column]) -> Column:
        return coalesce(*(when(kind == fmt.kind, func(fmt)) for fmt in formats))

    def permute_digits(kind: Column, encoded: Column) -> Column:
        tweaked_secret = concat_ws(
            "|", lit(secret), kind, encoded["radix"].cast("array<string>")
        )
        return let(
            tweaked_secret,
            lambda bound_secret: permute(
                encoded["digit"], encoded["radix"], bound_secret, inverse
            ),
        )

    def build_replacement(kind: Column) -> Column:
        digits = let(
            dispatch_by_kind(kind, lambda fmt: fmt.digits(value)),
            lambda encoded: permute_digits(kind, encoded),
        )
        pseudonym = let(
            digits,
            lambda new_digits: dispatch_by_kind(
                kind, lambda fmt: fmt.render(value, new_digits)
            ),
        )
        return struct(
            kind.alias("kind"), when(kind.isNotNull(), pseudonym).alias("value")
        )

    matched_kinds = (
        when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), fmt.kind))
        for fmt in formats
    )
    return let(coalesce(*matched_kinds), build_replacement)


def _compute_spans(parts: Column) -> Column:
    """Return the span in the concatenated text of each part with a non-null `kind`."""

    def build_span(part: Column, end_offset: Column) -> Column:
        length = F.length(part["value"])
        return struct(part["kind"], end_offset - length, length)

    def prefix_sum_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums,
            lambda partial_sum, index: partial_sum
            + zeroifnull(get(sums, index - stride)),
        )

    # Compute prefix sums by doubling the stride, since appending to an array would take quadratic time.
    lengths = transform(parts, lambda part: F.length(part["value"]))
    exponents = sequence(lit(0), log2(size(parts)).cast("int"))
    end_offsets = aggregate(exponents, lengths.cast("array<int>"), prefix_sum_step)
    return F.filter(
        zip_with(parts, end_offsets, build_span).cast(_SPANS_SCHEMA),
        lambda span: span["kind"].isNotNull(),
    )
