"""Row-level DataFrame steps: projections, filters, reshaping and set operations.

Every function is a pure ``DataFrame -> DataFrame`` transform (usable with
``DataFrame.transform``) and triggers no Spark action. Predicates are native, so they
are pushed to the Parquet scan where the input is a file.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Project and rename in one step: ``{source name: new name}``, in mapping order.

    Source names may hold spaces, brackets, slashes or camelCase; they are quoted.
    """
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in mapping.items()])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add columns or replace them in place, as one projection."""
    return df.withColumns(dict(exprs))


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Case-sensitive SQL ``LIKE``; NULL is dropped."""
    return df.where(F.col(column).like(pattern))


def any_of(column: str, equals: Sequence[str] = (), patterns: Sequence[str] = ()) -> Column:
    """An allow-list predicate: an OR of exact values and ``LIKE`` patterns."""
    conds = []
    if equals:
        conds.append(F.col(column).isin(list(equals)))
    conds += [F.col(column).like(p) for p in patterns]
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conds)


def filter_any_of(
    df: DataFrame, column: str, equals: Sequence[str] = (), patterns: Sequence[str] = ()
) -> DataFrame:
    return df.where(any_of(column, equals, patterns))


def filter_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Drop one value; NULLs are dropped with it (SQL three-valued logic)."""
    return df.where(F.col(column) != F.lit(value))


def filter_batch(df: DataFrame, column: str, day: _dt.date | str) -> DataFrame:
    """Keep one load date. On a table partitioned by that column this prunes partitions."""
    value = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return df.where(F.col(column) == F.lit(value))


def mask_when_missing(
    df: DataFrame, guard: str, columns: Sequence[str], blank: bool = False
) -> DataFrame:
    """Set ``columns`` to NULL where ``guard`` is NULL (or, with ``blank``, empty)."""
    ok = F.col(guard).isNotNull()
    if blank:
        ok = ok & (F.col(guard) != "")
    return df.withColumns({c: F.when(ok, F.col(c)) for c in columns})


def explode_array(df: DataFrame, column: str, keep: Sequence[str], alias: str = "item") -> DataFrame:
    """One row per element; a NULL or empty array drops its parent row."""
    return df.select(*keep, F.explode(column).alias(alias))


def flatten_struct(df: DataFrame, column: str, mapping: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Lift struct fields to top-level columns: ``{field: new name}``."""
    return df.select(*keep, *[F.col(column).getField(f).alias(n) for f, n in mapping.items()])


def unpivot_measures(
    df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str, value: str
) -> DataFrame:
    """Wide measure columns -> ``(name, value)`` rows; NULL values are kept."""
    return df.unpivot(list(ids), list(measures), name, value)


def redistribute(df: DataFrame, n: int | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Hash-partition by key, or round-robin without one; rows are unchanged."""
    if keys:
        return df.repartition(n, *keys) if n else df.repartition(*keys)
    return df.repartition(n) if n else df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication; NULLs compare equal."""
    return df.dropDuplicates()


def row_count(df: DataFrame) -> DataFrame:
    """The global row count as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
