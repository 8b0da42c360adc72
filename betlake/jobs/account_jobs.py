"""Jobs that create accounts, the country dimension and identity documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from betlake.operators import accounts
from betlake.session import write_table
from betlake.sources import tables as T
from betlake.sources.tables import read_table


def account_generation(spark: SparkSession, root: str) -> DataFrame:
    """Accounts from the locale quotas; also writes their countries and documents."""
    quotas = read_table(spark, root, T.LOCALE_QUOTAS)
    generated = write_table(accounts.generate_accounts(quotas), "generated_account")
    write_table(accounts.country_dimension(quotas, read_table(spark, root, T.COUNTRIES)), "generated_country")
    write_table(accounts.derive_documents(generated), "generated_document")
    return generated


def country_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One country per locale code, named from the country list."""
    return accounts.country_dimension(read_table(spark, root, T.LOCALE_QUOTAS), read_table(spark, root, T.COUNTRIES))


def document_generation(spark: SparkSession, root: str) -> DataFrame:
    """One document per input account, written as ``document``."""
    return write_table(accounts.derive_documents(read_table(spark, root, T.ACCOUNTS)), "document")
