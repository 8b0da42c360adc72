"""Runnable jobs: each takes a session and the folder of input tables and
returns its result as a DataFrame, writing the tables the job produces."""
