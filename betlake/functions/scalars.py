"""Scalar column functions used across the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Sport ids of the feed and the category names they decode to.
SPORT_CATEGORIES = {1: "soccer", 2: "tennis", 7522: "basket"}

# Feed time layouts: day first, 24-hour, leading zeros optional.
FEED_START_FORMAT = "d-M-yyyy H:mm"
FEED_END_FORMAT = "d-M-yyyy H:mm:ss"
# Store time layout: ISO date and 24-hour time.
STORE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_category(sport_id: Column | str) -> Column:
    """1 → soccer, 2 → tennis, 7522 → basket, anything else (or null) → null."""
    mapping = F.create_map(*[x for k, v in SPORT_CATEGORIES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, col_of(sport_id))


def parse_ntz(text: Column | str, fmt: str) -> Column:
    """Strict parse to ``timestamp_ntz``; unparseable text raises an error."""
    return F.to_timestamp_ntz(col_of(text), F.lit(fmt))


def try_parse_ntz(text: Column | str, fmt: str) -> Column:
    """Parse to ``timestamp_ntz``, giving null for text that is not a valid time."""
    c = col_of(text)
    valid = F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, F.lit(fmt)))


def replace_in_strings(df: DataFrame, find: str, replacement: str, where: Column | None = None,
                       skip: tuple[str, ...] = ()) -> DataFrame:
    """Replace every occurrence of ``find`` inside every string column, in one projection.

    With ``where`` only rows satisfying it are changed.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType) and field.name not in skip:
            replaced = F.replace(c, F.lit(find), F.lit(replacement))
            c = replaced if where is None else F.when(where, replaced).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def flatten_newlines(text: Column | str) -> Column:
    """Replace each newline character with one space."""
    return F.translate(col_of(text), "\n", " ")


def exact_sum(value: Column | str, scale: int = 6) -> Column:
    """Sum doubles exactly as decimals, rounded to ``scale`` places, returned as double."""
    return F.round(F.sum(col_of(value).cast("decimal(38,12)")), scale).cast("double")
