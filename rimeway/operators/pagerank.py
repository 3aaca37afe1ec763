"""Weighted PageRank."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, get, lit

from rimeway.operators.integrity import union_all
from rimeway.operators.skew import lookup_join
from rimeway.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def pagerank(
    edges_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` and its `score` after a fixed number of iterations from uniform scores.

    `edges_df` has `source` and `target` columns; an edge is weighted by its number of occurrences.
    A dangling node (one without outgoing edges) distributes its score across all nodes.

    Each iteration propagates scores along the edges, then adds the same teleport mass to every
    node so that the scores sum to 1. Computing that sum would cost an action, and another shuffle
    of the edges, per iteration. Because propagation is linear, Spark instead propagates only one
    unit of mass per node. The final contribution of each teleport mass is that unit distribution
    after the remaining number of steps, scaled by the teleport mass.
    """
    masses_df = _propagate_mass(
        _build_transition_weights(edges_df, damping), iterations
    )
    mass_by_step = dict(masses_df.groupBy("steps").sum("mass").collect())
    teleport_mass = get(
        lit(_compute_teleport_masses(mass_by_step)).cast("array<double>"), "steps"
    )
    return masses_df.groupBy("node").agg(
        F.sum(teleport_mass * col("mass")).alias("score")
    )


def _build_transition_weights(edges_df: DataFrame, damping: float) -> DataFrame:
    """Return each distinct edge's damped weight (`share`) and a zero-weight self-loop per node."""
    edge_counts_df = materialize(edges_df.groupBy("source", "target").count())
    out_degrees_df = edge_counts_df.groupBy("source").agg(F.sum("count").alias("total"))
    weight = (damping * col("count") / col("total")).alias("share")
    nodes_df = edge_counts_df.select(
        explode(array("source", "target")).alias("source")
    ).distinct()
    return materialize(
        lookup_join(edge_counts_df, out_degrees_df, "source")
        .select("source", "target", weight)
        .unionByName(nodes_df.selectExpr("source", "source as target", "0d as share"))
    )


def _propagate_mass(transitions_df: DataFrame, iterations: int) -> DataFrame:
    """Return the `mass` at each `node` after each number of `steps`, from one unit per node."""
    current_df = transitions_df.filter("share = 0").selectExpr(
        "source as node", "1d as mass"
    )
    step_dfs = [current_df.withColumn("steps", lit(0))]
    for completed in range(0, iterations, _CHECKPOINT_INTERVAL):
        batch_df = materialize(
            _advance_steps(
                current_df,
                transitions_df,
                min(_CHECKPOINT_INTERVAL, iterations - completed),
            )
        )
        current_df = batch_df.selectExpr("node", "element_at(masses, -1) as mass")
        exploded_df = batch_df.selectExpr("node", "posexplode(masses) as (steps, mass)")
        step_dfs.append(exploded_df.withColumn("steps", col("steps") + completed + 1))
    return union_all(step_dfs)


def _advance_steps(
    initial_df: DataFrame, transitions_df: DataFrame, num_steps: int
) -> DataFrame:
    """Return each node's `masses` array, with one element for each of the next `num_steps` steps.

    A node's self-loop carries the masses of earlier steps through each aggregation.
    """
    state_df = initial_df.toDF("source", "mass_0")
    mass_cols = [f"mass_{step}" for step in range(num_steps + 1)]
    for step in range(1, num_steps + 1):
        agg_exprs = [
            f"sum(if(share = 0, {name}, 0)) as {name}" for name in mass_cols[1:step]
        ]
        agg_exprs.append(f"sum(share * {mass_cols[step - 1]}) as {mass_cols[step]}")
        by_target = lookup_join(transitions_df, state_df, "source").groupBy(
            col("target").alias("source")
        )
        state_df = by_target.agg(*map(expr, agg_exprs))
    return state_df.select(
        col("source").alias("node"), array(*mass_cols[1:]).alias("masses")
    )


def _compute_teleport_masses(mass_by_step: Mapping[int, float]) -> list[float]:
    """Derive each iteration's per-node teleport mass, latest first, from the total mass by step."""
    teleport_masses: list[float] = []
    for _ in mass_by_step:
        propagated_mass = sum(
            mass * mass_by_step[steps] for steps, mass in enumerate(teleport_masses, 1)
        )
        teleport_masses.insert(0, (1 - propagated_mass) / mass_by_step[0])
    return teleport_masses
