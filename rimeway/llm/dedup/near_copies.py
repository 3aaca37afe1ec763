"""Near-duplicate detection and deduplication using SimHash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

from rimeway.llm.dedup.fingerprints import simhash
from rimeway.llm.dedup.gray_index import build_hamming_edges
from rimeway.operators.components import connected_components
from rimeway.operators.skew import first_per_key, salted_lookup_join
from rimeway.scratch import materialize


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, SimHash `fingerprint` and `component_id` (its group's minimum ID).

    Two documents share an edge if the Hamming distance between their fingerprints is at most
    `max_distance`, and each connected component is a group. Fingerprints are deduplicated before
    they are indexed.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with a null `doc_id` are grouped too, but null IDs are skipped when choosing
    the `component_id`. Other columns are ignored.
    """
    fingerprints = materialize(simhash(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = materialize(
        distinct_fingerprints.join(
            _find_fingerprint_components(distinct_fingerprints, max_distance),
            "fingerprint",
        )
    )
    min_ids = components.groupBy("component").agg(F.min("first_id").alias("least_id"))
    labeled_components = salted_lookup_join(
        components.drop("first_id"), min_ids, "component", "fingerprint"
    )
    component_lookup = distinct_fingerprints.join(
        labeled_components, "fingerprint", "left"
    ).select("fingerprint", coalesce("least_id", "first_id").alias("component_id"))
    grouped_docs = salted_lookup_join(
        fingerprints, component_lookup, "fingerprint", "doc_id"
    )
    return grouped_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `group_near_duplicates`.

    The row with the smallest `doc_id` is kept, nulls last. Rows that share an ID are distinguished
    by their text, so null or duplicate IDs never cause a group to be dropped. Ties are broken by
    content, so the result is deterministic.
    """
    member_key = struct(
        isnull("doc_id").alias("is_unnamed"), "doc_id", xxhash64("text").alias("digest")
    ).alias("member")
    min_member_key = F.min("member").alias("member")
    fingerprints = simhash(docs, shingle_words, beside=[member_key])
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(min_member_key)
    )
    representatives = (
        distinct_fingerprints.join(
            _find_fingerprint_components(distinct_fingerprints, max_distance),
            "fingerprint",
            "left",
        )
        .groupBy(coalesce("component", "fingerprint"))
        .agg(min_member_key.cast("string").alias("member"))
    )
    # A string join key lets the ranking reuse the join's partitioning, so texts are shuffled only once.
    keyed_docs = docs.select(
        member_key.cast("string").alias("member"), struct("*").alias("document")
    )
    matched_docs = keyed_docs.join(representatives.select("member"), "member")
    tiebreaker = col("document").dropFields("text").cast("string")
    return first_per_key(matched_docs, ["member"], [tiebreaker]).select("document.*")


def _find_fingerprint_components(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each `fingerprint` that has an edge to its `component`, labeled by a member fingerprint."""
    labels = connected_components(
        build_hamming_edges(distinct_fingerprints, max_distance)
    )
    return labels.toDF("fingerprint", "component")
