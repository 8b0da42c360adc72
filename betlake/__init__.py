"""betlake: a Spark-native batch engine for betting-exchange data.

It stages a raw exchange feed, normalizes it into categories, events,
markets, contracts, trades and bets, checks keys and references of a
relational store, and publishes one wide analytics table.  Every operator is
a deterministic DataFrame transformation built from Spark's own functions.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming", "jobs"]
