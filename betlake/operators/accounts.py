"""Exchange accounts from per-locale quotas, the country dimension and identity documents.

All random attributes are seeded hashes of the account id, so they are the
same whatever the partitioning and however often a task is retried.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betlake.functions.joins import broadcast_if_small
from betlake.functions.keys import dense_ids, expand_counts, uniform_below
from betlake.functions.scalars import flatten_newlines
from betlake.operators.normalize import DEFAULT_SEED

AS_OF = dt.date(2026, 9, 1)
# Probabilities of the account flags, in basis points.
EXCLUDED_BP = 800
APPROVED_BP = 8000
# Identity document types and file extensions an account can be given.
DOCUMENT_TYPES = ["Driver License", "Identification Card", "Bill"]
FILE_EXTENSIONS = ["pdf", "png", "jpeg"]


def country_code(locale):
    """Country code of a locale: the text after its last '_'."""
    return F.substring_index(locale, "_", -1)


def expand_quotas(quotas: DataFrame) -> DataFrame:
    """One row per account: quota rows per locale, ids 1..n in locale order.

    The quota table has one row per locale, so the running start of each
    locale is a window over that small table; the accounts themselves are
    emitted in bounded chunks.
    """
    valid = quotas.where(F.col("quota") >= 1)
    starts = valid.withColumn(
        "_start", F.coalesce(F.sum("quota").over(Window.orderBy("locale").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)).cast("bigint"))
    rows = expand_counts(starts, "quota", index_col="_i")
    return rows.select((F.col("_start") + F.col("_i")).alias("id"), "locale")


def seed_account_attributes(accounts: DataFrame, seed: int = DEFAULT_SEED, as_of: dt.date = AS_OF) -> DataFrame:
    """Flags, birth date, balance and contact templates for accounts with ``id`` and ``locale``."""
    i = F.col("id")
    as_of_col = F.lit(as_of)
    oldest = F.add_months(as_of_col, -90 * 12)
    youngest = F.add_months(as_of_col, -18 * 12)
    span = F.datediff(youngest, oldest) + 1
    code = country_code(F.col("locale"))
    street = uniform_below(seed, "street", 999, i) + 1
    return accounts.select(
        "id", "locale", code.alias("country_id"),
        F.concat(F.lit("Customer "), i.cast("string")).alias("name"),
        flatten_newlines(F.concat(F.lit("Street "), street.cast("string"), F.lit("\n"),
                                  F.lpad((uniform_below(seed, "zip", 100000, i)).cast("string"), 5, "0"),
                                  F.lit(" "), code)).alias("address"),
        F.date_add(oldest, uniform_below(seed, "birth", span, i).cast("int")).alias("date_of_birth"),
        F.concat(F.lit("+"), F.lpad(uniform_below(seed, "phone", 10 ** 9, i).cast("string"), 9, "0")).alias("phone"),
        F.concat(F.lit("customer"), i.cast("string"), F.lit("@mail.example")).alias("email"),
        (uniform_below(seed, "excluded", 10000, i) < EXCLUDED_BP).alias("excluded"),
        (uniform_below(seed, "approved", 10000, i) < APPROVED_BP).alias("approved"),
        uniform_below(seed, "balance", 1000000, i).cast("double").alias("balance"))


def generate_accounts(quotas: DataFrame, seed: int = DEFAULT_SEED, as_of: dt.date = AS_OF) -> DataFrame:
    return seed_account_attributes(expand_quotas(quotas), seed, as_of)


def country_dimension(quotas: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per distinct locale country code, named from the country list."""
    codes = quotas.select(country_code(F.col("locale")).alias("id")).distinct()
    names = countries.select("id", "name")
    return codes.join(broadcast_if_small(names), "id", "left").select("id", "name")


def derive_documents(accounts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One identity document per account: approval copied, seeded type and extension."""
    numbered = dense_ids(accounts.select(F.col("id").alias("user_id"), "approved"), ["user_id"], id_col="id")
    kind = F.element_at(F.array(*[F.lit(t) for t in DOCUMENT_TYPES]),
                        (uniform_below(seed, "document_type", len(DOCUMENT_TYPES), F.col("user_id")) + 1).cast("int"))
    ext = F.element_at(F.array(*[F.lit(e) for e in FILE_EXTENSIONS]),
                       (uniform_below(seed, "file_extension", len(FILE_EXTENSIONS), F.col("user_id")) + 1).cast("int"))
    stem = F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit("file"), F.col("user_id").cast("string"))), 1, 12)
    return numbered.select(
        "id", kind.alias("type"), F.concat(F.lit("doc_"), stem, F.lit("."), ext).alias("file"),
        F.when(F.col("approved"), F.lit("True")).otherwise(F.lit("False")).alias("approved"), "user_id")
