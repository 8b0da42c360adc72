"""Rings of accounts that trade against each other: connected components.

Components come from randomized contraction: in every round each vertex moves
to the neighbour (or itself) that is first in a fresh random order, and the
edges are redrawn between the vertices moved to.  A constant share of the
vertices disappears per round on any graph, so rounds grow with the logarithm
of the vertex count, also along chains.  Each round is checkpointed; a lost
executor recomputes at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betlake.session import reliable_checkpoint


def trade_edges(trades: DataFrame, bets: DataFrame) -> DataFrame:
    """One edge (back account, lay account) per trade whose two bets exist."""
    users = bets.select(F.col("id").alias("_bet"), F.col("user_id"))
    back = users.select(F.col("_bet").alias("back_bet_id"), F.col("user_id").alias("src"))
    lay = users.select(F.col("_bet").alias("lay_bet_id"), F.col("user_id").alias("dst"))
    return (trades.select("back_bet_id", "lay_bet_id")
            .join(back, "back_bet_id").join(lay, "lay_bet_id")
            .select("src", "dst"))


def component_roots(edges: DataFrame) -> DataFrame:
    """Per vertex ``v`` of the ``src``/``dst`` edges a ``root`` shared by exactly its component.

    Edges with a null end are ignored; a vertex with only a loop is its own root.
    """
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = reliable_checkpoint(e.select(F.col("src").alias("v"), F.col("dst").alias("n"))
                               .unionByName(e.select(F.col("dst").alias("v"), F.col("src").alias("n"))).distinct())
    rounds: list[DataFrame] = []
    while not rounds or both.limit(1).count():
        order = lambda c: F.xxhash64(F.lit(len(rounds)), F.col(c))
        first = both.groupBy("v").agg(F.min(order("n")).alias("h"), F.min_by("n", order("n")).alias("n"))
        moves = reliable_checkpoint(first.select("v", F.when(order("v") <= F.col("h"), F.col("v")).otherwise(F.col("n")).alias("root")))
        rounds.append(moves)
        both = reliable_checkpoint(
            both.join(moves, "v").select(F.col("root").alias("a"), F.col("n").alias("v"))
            .join(moves, "v").select(F.col("a").alias("v"), F.col("root").alias("n"))
            .where("v != n").distinct())
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("v").alias("root"), F.col("root").alias("_last"))
        roots = rounds.pop().join(later, "root", "left").select("v", F.coalesce("_last", "root").alias("root"))
    return reliable_checkpoint(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Per vertex: ``component`` (smallest vertex id reachable) and the component's ``size``."""
    roots = component_roots(edges)
    named = roots.groupBy("root").agg(F.min("v").alias("component"), F.count(F.lit(1)).alias("size"))
    return roots.join(named, "root").select(F.col("v").alias("user_id"), "component", "size")
