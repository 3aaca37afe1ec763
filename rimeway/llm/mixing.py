"""Mix the sources of a corpus to target weights, with exact word counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rimeway.llm.prefix_sums import (
    range_bucket,
    compute_bucket_totals,
    with_positions,
    with_prefix_sums,
)
from rimeway.llm.texts import first_words, word_count
from rimeway.scratch import materialize
from rimeway.session import get_shuffle_partitions


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sort_order = col("source").asc_nulls_last()
    partitioned_sources = (
        docs.select("source").distinct().repartitionByRange(sort_order)
    )
    bucketed_sources = partitioned_sources.withColumns(
        {"group": lit(0), "stretch": spark_partition_id()}
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    weight_index = (col("position") % len(cycle)).cast("int")
    return with_positions(materialize(bucketed_sources), [sort_order]).select(
        "source", weights[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each row of `docs`, given its token count `size`.

    The budget is `share` times the total token count, allocated across sources by `weights`
    (`source`, `weight`). Each target is capped at `max_epochs` times its source's size, and the
    excess is redistributed to the other sources by weight. A source is repeated for as many full
    epochs as fit into its rounded target. The remainder is filled with its documents, ordered by a
    hash of `doc_id` and `seed`, and the last one is truncated.

    Each input row is returned as the struct `document` to avoid column name collisions, along with
    `size`, `source_size`, `target` and `taken` (summed over all epochs). A null source is treated
    like any other, a null size counts as 0, and a source without a positive weight gets no tokens.
    Duplicate rows count separately. Hash ties are broken by content, so the result is deterministic.
    """
    hash_key = xxhash64("doc_id", lit(seed))
    bucketed_docs = docs.select(
        struct("*").alias("document"),
        struct("source").alias("group"),
        range_bucket(hash_key, 4 * get_shuffle_partitions(docs.sparkSession)).alias(
            "stretch"
        ),
        hash_key.alias("key"),
        zeroifnull(size).cast("bigint").alias("size"),
    )
    bucket_totals = materialize(compute_bucket_totals(bucketed_docs, col("size")))
    totals_with_targets = bucket_totals.join(
        _compute_source_targets(bucket_totals, weights, share, max_epochs), "group"
    )
    docs_with_offsets = with_prefix_sums(
        bucketed_docs,
        totals_with_targets,
        ["key", "size", xxhash64(col("document").cast("string"))],
        col("size"),
    )

    budget = F.round("target").cast("bigint")
    epoch_size = greatest("source_size", lit(1))
    full_epochs = call_function("div", budget, epoch_size)
    partial_epoch_tokens = least(
        "size", greatest(budget % epoch_size - col("before"), lit(0))
    )
    sampled_tokens = full_epochs * col("size") + partial_epoch_tokens
    return docs_with_offsets.select(
        "document", "size", "source_size", "target", sampled_tokens.alias("taken")
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus from `plan_mix`, using words as tokens and keeping the columns of `docs`.

    A document appears once per epoch that includes it, with the same `doc_id`. At most one copy per
    source has its `text` truncated. Documents with no words, including null texts, are dropped.
    """
    plan = plan_mix(docs, weights, word_count("text"), share, max_epochs, seed)
    remaining = explode(sequence("taken", lit(1), -col("size"))).alias("remaining")
    copies = plan.filter("taken > 0").select("document", "size", remaining)
    text = col("document.text")
    truncated_text = when(
        expr("remaining < size"), first_words(text, col("remaining"))
    ).otherwise(text)
    return copies.select(
        col("document").withField("text", truncated_text).alias("copy")
    ).select("copy.*")


def _compute_source_targets(
    bucket_totals: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return the `source_size` and `target` token count of each `group`."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    weights_by_group = valid_weights.groupBy(struct("source").alias("group"))
    sources = materialize(
        bucket_totals.groupBy("group")
        .agg(F.sum("total").alias("source_size"))
        .join(
            weights_by_group.agg(F.max("weight").cast("double").alias("weight")),
            "group",
            "left",
        )
        .fillna(0.0, "weight")
    )
    weight = col("weight")
    token_cap = (col("source_size") * max_epochs).cast("double")

    # Water-filling: raise the tokens per unit of weight until no additional source hits its cap.
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > token_cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, token_cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (share * total_tokens - capped_tokens) / uncapped_weight
            <= tokens_per_weight
        ):
            break
        tokens_per_weight = (share * total_tokens - capped_tokens) / uncapped_weight
    return sources.select(
        "group",
        "source_size",
        least(weight * tokens_per_weight, token_cap).alias("target"),
    )
