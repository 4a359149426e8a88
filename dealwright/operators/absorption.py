"""Absorption probabilities: how likely a weighted random walk is to end in a goal state.

The transition matrix is squared repeatedly, so after n iterations each row represents 2^n steps.
Even a walk that cycles for millions of steps therefore needs only a few dozen iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dealwright.operators.salted import with_group_aggregate
from dealwright.session import broadcast_if_small, materialize

# Once an iteration raises no probability by more than this fraction, neither can the rest combined.
TOLERANCE = 1e-12


def compute_absorption_probabilities(
    states: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Add ``chance``, the probability that a walk from each state ends in a goal state.

    Args:
        states: One row per non-null ``state``, of any type, with a boolean ``is_goal``.
        transitions: One row per ``source`` and ``target`` state, with a positive ``weight``. A
            walk ends in a state with no outgoing transitions, so goal states must have none.
    """
    # Drop self-loops, which delay a walk but do not affect where it ends.
    edges = transitions.filter("source != target")
    with_totals = with_group_aggregate(
        edges, "source", "target", F.sum("weight").alias("total")
    )
    # A null target marks a walk that has been absorbed in a goal state.
    goals = states.filter("is_goal").selectExpr("state", "NULL", "1D")
    transition_probs = with_totals.selectExpr(
        "source", "target", "weight / total AS chance"
    )
    walks = materialize(transition_probs.union(goals))
    while True:
        walks = materialize(_double_walk_length(walks))
        if walks.filter(f"target IS NULL AND gain > {TOLERANCE} * chance").isEmpty():
            break
    absorbed = walks.filter("target IS NULL").selectExpr(
        "source state", "least(chance, 1D) chance"
    )
    return states.join(absorbed, "state", "left").fillna({"chance": 0.0})


def _double_walk_length(walks: DataFrame) -> DataFrame:
    """Square the transition matrix. ``gain`` is the probability mass added in this iteration."""
    next_walks = walks.selectExpr(
        "source AS target", "target AS next_target", "chance AS next_chance"
    )
    extended = walks.join(broadcast_if_small(next_walks), "target").selectExpr(
        "source",
        "next_target AS target",
        "0D AS settled",
        "chance * next_chance AS gain",
    )
    absorbed = walks.filter("target IS NULL").selectExpr(
        "source", "target", "chance", "0D"
    )
    return (
        extended.union(absorbed)
        .groupBy("source", "target")
        .agg(expr("sum(settled + gain) AS chance"), expr("sum(gain) AS gain"))
    )
