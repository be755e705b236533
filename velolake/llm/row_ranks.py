"""Positions of rows in a total order, without passing them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.llm.saved import saved

_LOCAL = (1 << 33) - 1  # monotonically_increasing_id() keeps the row's number inside its partition in these bits


def ranked(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add each row's position (from 0, without gaps) in ``order``.

    Rows are range-partitioned and sorted, then written to the checkpoint folder so that numbers stay
    the same however often a part is read. Equal keys spread over no more than one partition, so end
    ``order`` with a column that tells most rows apart.
    """
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = saved(
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
    )
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))  # one row per partition
    return (
        placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit(_LOCAL))).drop("_part", "_at", "_before")
    )
