"""End-to-end jobs composed from the operators: normalization runs, store
refreshes and publishing the wide table."""
