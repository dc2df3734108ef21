"""strata: composable PySpark operators for warehouse, document, graph, log,
enrichment and tabular-learning jobs.

Operators are plain functions from DataFrames (and column names) to
DataFrames; they plan as ordinary Catalyst queries. ``strata.plans`` binds
them to concrete tables as runnable jobs, and ``strata.streaming`` holds the
incremental versions of the log and load jobs.
"""

from strata.session import build_session, checkpoint_root, new_location

__all__ = ["build_session", "checkpoint_root", "new_location"]
