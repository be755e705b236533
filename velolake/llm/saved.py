"""Intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from velolake.session import checkpoint_dir, run_label


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed now and kept in the session's shared checkpoint folder.

    Later steps read the stored rows, so a lost executor does not bring back the work before them.
    """
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like ``saved``, but as a Parquet table: smaller for long arrays, and later steps read single columns."""
    path = f"{checkpoint_dir(rows.sparkSession)}/{run_label('rows')}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
