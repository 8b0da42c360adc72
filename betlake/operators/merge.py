"""Merging fresh rows into a keyed table: new rows replace matching keys, others are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(existing: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Every fresh row plus every existing row whose key no fresh row has.

    Existing rows sharing a key go together: all are replaced when the key is
    fresh, else all are kept.  A null key part never matches.  Merging the
    same fresh rows again gives the same table.
    """
    fresh_keys = fresh.select(*keys).distinct()
    kept = existing.join(fresh_keys, keys, "left_anti")
    return fresh.unionByName(kept.select(*fresh.columns))
