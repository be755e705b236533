"""Shards whose files cover small ranges of several metadata columns at once.

Each column is cut into equal shares of the rows. The shares are the coordinates of a grid cell, and
rows are sorted along a Hilbert curve through the grid. Runs of that order become shards, so a filter
on any of the columns can skip most files by their minimum and maximum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.columns import keeps_input_columns
from velolake.llm.row_ranks import ranked

BITS = 5
SHARDS = 16


def _number(column: str, kind: str, skip: int) -> Column:
    """The column as a number in the same order; text by seven bytes after the part that all values share."""
    if kind != "string":
        return F.col(column).cast("double")
    tail = F.rpad(F.substring(F.encode(F.col(column), "UTF-8"), skip + 1, 7), 7, F.lit(b"\x00"))
    return F.conv(F.hex(tail), 16, 10).cast("double")


def _shared_start(low: str | None, high: str | None) -> int:
    pairs = zip((low or "").encode(), (high or "").encode())
    return next((n for n, (a, b) in enumerate(pairs) if a != b), 0)


def grid_cells(rows: DataFrame, columns: list[str], bits: int = BITS) -> DataFrame:
    """Add ``_x0``, ``_x1``, ...: each column's share of the rows, from 0 to 2**bits - 1. NULL counts as 0."""
    kinds = dict(rows.dtypes)
    texts = [c for c in columns if kinds[c] == "string"]
    ends = rows.agg(F.lit(0), *(f(c).alias(f"{c}_{n}") for c in texts for n, f in enumerate((F.min, F.max)))).first()
    numbers = {c: _number(c, kinds[c], _shared_start(ends[f"{c}_0"], ends[f"{c}_1"]) if c in texts else 0) for c in columns}
    shares = F.array(*(F.lit(k / 2**bits) for k in range(1, 2**bits)))
    cuts = rows.agg(*(F.percentile_approx(numbers[c], shares).alias(f"cuts_{n}") for n, c in enumerate(columns))).first()
    for n, column in enumerate(columns):
        limits = sorted(set(cuts[n] or []))
        passed = [(numbers[column] > F.lit(limit)).cast("int") for limit in limits]
        rows = rows.withColumn(f"_x{n}", F.coalesce(reduce(lambda a, b: a + b, passed, F.lit(0)), F.lit(0)))
    return rows


def hilbert_index(rows: DataFrame, dimensions: int, bits: int = BITS, name: str = "curve") -> DataFrame:
    """Replace ``_x0``, ``_x1``, ... by the cell's position along the Hilbert curve.

    From the highest bit down, each set bit mirrors the finer part of the first coordinate and each
    clear one swaps it with the coordinate at hand. A Gray code then puts the cells in curve order.
    """
    axes = [f"_x{n}" for n in range(dimensions)]
    cell = F.array(*axes)
    for_each_bit = F.expr(f"sequence(0, {(bits - 1) * dimensions - 1})") if bits > 1 else F.array().cast("array<int>")

    def turned(x: Column, step: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1), F.lit(bits - 1) - F.floor(step / dimensions).cast("int"))
        axis, finer = F.get(x, step % dimensions), bit - 1
        swapped = F.get(x, F.lit(0)).bitwiseXOR(axis).bitwiseAND(finer)
        change = F.when(axis.bitwiseAND(bit) != 0, F.array(finer, F.lit(0))).otherwise(F.array(swapped, swapped))
        return F.transform(x, lambda value, n: value.bitwiseXOR(F.when(n == 0, change[0]).when(n == step % dimensions, change[1]).otherwise(0)))

    rows = rows.withColumn("_cell", F.aggregate(for_each_bit, cell, turned))
    gray = [reduce(Column.bitwiseXOR, (F.col("_cell")[k] for k in range(n + 1))) for n in range(dimensions)]
    rows = rows.withColumn("_gray", F.array(*gray))
    last = F.col("_gray")[dimensions - 1]
    turn = reduce(Column.bitwiseXOR, (F.when(last.bitwiseAND(F.lit(1 << level)) != 0, (1 << level) - 1).otherwise(0) for level in range(1, bits)), F.lit(0))
    rows = rows.withColumn("_turn", turn)
    digits = [
        F.shiftleft(F.shiftright(F.col("_gray")[n].bitwiseXOR(F.col("_turn")), level).bitwiseAND(F.lit(1)).cast("long"), level * dimensions + dimensions - 1 - n)
        for level in range(bits) for n in range(dimensions)
    ]
    return rows.withColumn(name, reduce(Column.bitwiseOR, digits)).drop(*axes, "_cell", "_gray", "_turn")


@keeps_input_columns
def hilbert_shards(rows: DataFrame, columns: list[str], ties: list[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Add ``curve``, ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps inside its shard).

    Shards differ by one row at most. Rows of one cell are ordered by ``ties``, NULLs first. An empty
    input gives an empty result. Input columns named curve, shard or slot are replaced, all others stay.
    """
    placed = ranked(hilbert_index(grid_cells(rows, columns, bits), len(columns), bits), [F.col("curve"), *map(F.col, ties)], "_rank")
    total = placed.count()
    first = F.expr(f"({total}L * shard + {shards - 1}) DIV {shards}")
    return placed.withColumn("shard", F.expr(f"CAST(_rank * {shards} DIV {max(total, 1)} AS INT)")).withColumn("slot", F.col("_rank") - first).drop("_rank")


def run_shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards with equal row counts, clustered by language, source and size."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", "source", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return hilbert_shards(rows, ["lang", "source", "size"], ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "lang", "source", "curve"
    )
