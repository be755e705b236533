"""Catalog tables for the bronze, silver and gold layers.

Snapshots are replaced whole, histories are partitioned by batch date and replaced one
day at a time, so every write can be re-run without duplicating rows:

* ``overwrite``           write a staging table, then swap it in: a failed write leaves the
                          old snapshot untouched.
* ``replace_partition``   one day's rows staged and swapped in at commit (a failed write keeps
                          the old day); empty input clears the day; other days stay.
* ``replace_partitions``  dynamic partition overwrite: every day present in the input is
                          replaced, days absent from it are kept; rows are rebalanced by
                          day first so each day is written as a few right-sized files.
* ``merge_partitions``    the same for rows that are built from the table itself: they are written
                          aside first, and a stopped replacement is finished at the next access.
* ``drop_partitions``     purge published days from a table; a missing table is a no-op.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.session import session_setting

# Files that one task may have open at once; with more partitions than these it sorts its rows by partition.
GATHERED_WRITERS = 64


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (_dt.date, _dt.datetime)):
        return f"'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """The tables of one pipeline, kept in one catalog database."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    # -- names and reads ---------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        self._finish_swap(name)
        return self._has(name)

    def _has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def _finish_swap(self, name: str) -> None:
        """Finish what a stopped job left: an old snapshot set aside, or merged rows not yet moved in."""
        if not self._has(name) and self._has(f"{name}__previous"):
            self._rename(f"{name}__previous", name)
        if self._has(f"{name}__merged"):
            merged = self.spark.table(self.qualified(f"{name}__merged"))
            parts = [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{name}") if c.isPartition]
            self._insert(merged, name, parts, [c for c in self.columns(name) if c not in parts])
            self.spark.sql(f"DROP TABLE {self.qualified(f'{name}__merged')}")

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(new_name)}")
        if any(c.isPartition for c in self.spark.catalog.listColumns(f"{self.database}.{new_name}")):
            # a renamed partitioned table must re-register its partitions
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(new_name)} SYNC PARTITIONS")

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Scan a table, whole or projected; the projection reaches the Parquet reader."""
        self._finish_swap(name)
        return table_scan(self.spark, self.qualified(name), columns)

    def columns(self, name: str) -> list[str]:
        return self.spark.table(self.qualified(name)).columns

    # -- snapshot writes ---------------------------------------------------------------
    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Replace a snapshot table. The new rows are fully written before the swap.

        The old snapshot is set aside, not dropped, until the new one has its name. A job that
        stops in between leaves it there, and the next access through this class brings it back.
        """
        staging = f"{name}__staging_{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(staging))
        if self.exists(name):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(f'{name}__previous')}")
            self._rename(name, f"{name}__previous")
        self._rename(staging, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(f'{name}__previous')}")

    # -- history writes ----------------------------------------------------------------
    def _ensure_partitioned(self, df: DataFrame, name: str, columns: str | Sequence[str]) -> list[str]:
        parts = [columns] if isinstance(columns, str) else list(columns)
        if not self.exists(name):
            data_cols = [c for c in df.columns if c not in parts]
            (
                df.select(*data_cols, *parts)
                .limit(0)
                .write.format("parquet")
                .partitionBy(*parts)
                .saveAsTable(self.qualified(name))
            )
        return [c for c in self.columns(name) if c not in parts]

    def replace_partition(self, df: DataFrame, name: str, column: str, value) -> None:
        """Make partition ``column = value`` hold exactly ``df``'s rows (created if missing).

        The rows are staged and swapped in when the write commits, so a write that fails
        midway leaves the old rows of that day in place. Empty input clears the day.
        """
        self._ensure_partitioned(df, name, column)
        rows = df.drop(column) if column in df.columns else df
        if rows.isEmpty():
            self.drop_partitions(name, column, [value])
            return
        self.replace_partitions(rows.withColumn(column, F.lit(value)), name, column)

    def replace_partitions(self, df: DataFrame, name: str, columns: str | Sequence[str], gathered: bool = False) -> None:
        """Replace every partition present in ``df``; other partitions are kept.

        ``gathered`` says that the rows come from a table with the same partitions and no step since has
        shuffled them. Then each task writes the rows that it reads, and none are moved.
        """
        parts = [columns] if isinstance(columns, str) else list(columns)
        self._insert(df, name, parts, self._ensure_partitioned(df, name, parts), gathered)

    def merge_partitions(self, df: DataFrame, name: str, columns: str | Sequence[str]) -> None:
        """Replace every partition present in ``df``, which may read the table's own old rows."""
        self._ensure_partitioned(df, name, columns)
        staging = f"{name}__staging_{uuid.uuid4().hex[:8]}"
        df.write.format("parquet").saveAsTable(self.qualified(staging))
        self._rename(staging, f"{name}__merged")
        self._finish_swap(name)

    def _insert(self, df: DataFrame, name: str, parts: Sequence[str], data_cols: Sequence[str], gathered: bool = False) -> None:
        session = df.sparkSession
        view = f"_velolake_{uuid.uuid4().hex[:12]}"
        df.select(*data_cols, *parts).createOrReplaceTempView(view)
        try:
            # a task that reads a few partitions can keep all their files open, and need not sort its rows
            writers = GATHERED_WRITERS if gathered else session.conf.get("spark.sql.maxConcurrentOutputFileWriters")
            with (
                session_setting(session, "spark.sql.sources.partitionOverwriteMode", "dynamic"),
                session_setting(session, "spark.sql.maxConcurrentOutputFileWriters", str(writers)),
            ):
                # REBALANCE clusters rows by partition value; adaptive execution then
                # splits oversized days and merges small ones, so each partition gets a
                # few right-sized files instead of one file per task
                hint = "" if gathered else f"/*+ REBALANCE({', '.join(f'`{c}`' for c in parts)}) */ "
                session.sql(
                    f"INSERT OVERWRITE TABLE {self.qualified(name)} "
                    f"PARTITION ({', '.join(f'`{c}`' for c in parts)}) "
                    f"SELECT {hint}{', '.join(f'`{c}`' for c in [*data_cols, *parts])} FROM {view}"
                )
        finally:
            session.catalog.dropTempView(view)

    def drop_partitions(self, name: str, column: str, values: Iterable) -> None:
        """Delete the rows of the given batch dates; nothing happens for a missing table."""
        values = list(values)
        if not values or not self.exists(name):
            return
        # one statement per bounded chunk of dates keeps the SQL text small
        for start in range(0, len(values), 200):
            specs = ", ".join(
                f"PARTITION (`{column}` = {_sql_literal(v)})" for v in values[start : start + 200]
            )
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {specs}")

    def partition_values(self, name: str, column: str) -> list:
        """The batch dates a partitioned table holds (read from the catalog, no scan)."""
        if not self.exists(name):
            return []
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect():
            for part in row[0].split("/"):
                key, _, raw = part.partition("=")
                if key == column:
                    out.append(raw)
        return out


def table_scan(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table, whole or projected."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def delete_batch(store: TableStore, name: str, column: str, day) -> None:
    """Delete one load date from a history table; a missing table or day is not an error."""
    store.drop_partitions(name, column, [day])
