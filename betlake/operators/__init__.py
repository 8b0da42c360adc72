"""DataFrame operators of the exchange pipeline: staging, normalization,
trade expansion, accounts, quality checks, the wide table and analytics."""
