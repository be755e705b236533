"""Incremental versions of the pipelines on Structured Streaming.

Each job reads newly landed files with the file source, processes them with
``trigger(availableNow=True)`` (run it on a schedule, or use a processing-time trigger),
and keeps its progress in a checkpoint folder, so a stopped job restarts where it left
off without losing or repeating input. Forecasts are in ``keyed_forecasts``.

* ``incidents_stream``   lands each micro-batch idempotently (partition per batch id),
                         then rebuilds every affected day from *all* of its landed rows
                         and re-gates it; gold always equals the batch backfill.
* ``branded_stream``     lands foods, brand rows and master rows by ranges of food ids and
                         rebuilds the ranges that a micro-batch touches, so a late brand row
                         completes the foods before it.
* ``produce_stream``     stateless typing and unpivot into a file sink, whose commit log
                         makes each input row's eight rows appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake.operators.quality import evaluate
from velolake.plans import foods as fd
from velolake.plans import incidents as inc
from velolake.plans import produce as pr
from velolake.sources.tables import TableStore

LANDED_CALLS = "incidents_landed"
BRANDED_CURRENT = "branded_nutrients_current"
FOOD_KEYS = {"nutrient_foods": "fdcId", "branded_food": "fdc_id", "food": "fdc_id"}


def _run(stream_writer) -> None:
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------------------
# incidents
# ---------------------------------------------------------------------------------------
def refresh_days(store: TableStore, gazetteer: DataFrame, days: list, city: str = inc.CITY) -> None:
    """Rebuild bronze for the given load days from every landed row, then re-gate and
    publish them, so gold holds exactly the passing days."""
    if not days:
        return
    landed = store.read(LANDED_CALLS).where(F.col("load_date").isin(days)).drop("batch_id")
    # landed rows lie by day already and stay where they are: the addresses of one city fit into every task
    store.replace_partitions(inc.bronze_calls(landed, F.broadcast(gazetteer), city), inc.BRONZE, inc.DAY, gathered=True)
    inc.publish_days(store, days)


def incidents_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    store: TableStore,
    gazetteer: DataFrame,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish accident rows as daily call files land; returns the gold table."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    calls = reader.parquet(landing_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        days = [r[0] for r in rows.select("load_date").distinct().collect()]
        if days:
            # a replayed batch id overwrites exactly its own partitions: landing is idempotent
            store.replace_partitions(rows, LANDED_CALLS, ["load_date", "batch_id"])
            refresh_days(store, gazetteer, days)

    _run(calls.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    if not store.exists(inc.GOLD):
        return inc.accident_silver(inc.bronze_calls(store.read(LANDED_CALLS).drop("batch_id"), gazetteer)).limit(0)
    return store.read(inc.GOLD).select(*inc.SILVER_COLUMNS)


# ---------------------------------------------------------------------------------------
# branded foods
# ---------------------------------------------------------------------------------------
def branded_stream(
    spark: SparkSession,
    landing_dir: str,
    schemas: dict[str, T.StructType],
    store: TableStore,
    checkpoint: str,
    files_per_batch: int | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Keep the branded nutrient table current as release files land in any order.

    ``landing_dir`` has one folder per table of ``FOOD_KEYS``. Rows are landed by a hash of the food
    id, and only the buckets that a micro-batch touches are joined again. ``buckets`` must stay the
    same for one store. Gold is replaced when all landed rows together pass the gate. Returns the
    rows that the gate judges.
    """
    def landed(name: str) -> DataFrame:
        if store.exists(f"{name}_landed"):
            return store.read(f"{name}_landed").drop("batch_id")
        return spark.createDataFrame([], schemas[name]).withColumn("bucket", F.lit(0))

    def land(name: str):
        def process(batch: DataFrame, batch_id: int) -> None:
            bucket = F.pmod(F.xxhash64(FOOD_KEYS[name]), F.lit(buckets)).cast("int")
            rows = batch.withColumns({"bucket": bucket, "batch_id": F.lit(batch_id).cast("long")})
            touched = [r[0] for r in rows.select("bucket").distinct().collect()]
            # a replayed batch id overwrites exactly its own partitions
            store.replace_partitions(rows, f"{name}_landed", ["bucket", "batch_id"])
            parts = [landed(n).where(F.col("bucket").isin(touched)).drop("bucket") for n in FOOD_KEYS]
            built = fd.branded_candidates(*parts).withColumn("bucket", F.pmod(F.xxhash64("fdc_id"), F.lit(buckets)).cast("int"))
            store.replace_partitions(built, BRANDED_CURRENT, "bucket")

        return process

    for name in FOOD_KEYS:
        reader = spark.readStream.schema(schemas[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(f"{landing_dir}/{name}").writeStream.foreachBatch(land(name))
        _run(stream.option("checkpointLocation", f"{checkpoint}/{name}"))
    current = store.read(BRANDED_CURRENT).select(*fd.BRANDED_COLUMNS)
    if evaluate(current, fd.BRANDED_RULES).passed:
        store.overwrite(current, fd.BRANDED_GOLD)
    return current


# ---------------------------------------------------------------------------------------
# produce
# ---------------------------------------------------------------------------------------
def produce_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    output_dir: str,
    checkpoint: str,
    day,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Type and unpivot produce rows as files land; the file sink's commit log gives
    exactly-once output across restarts. Returns the committed rows."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(landing_dir)
    typed = pr.typed_measures(rows)
    out = pr.union_all(
        *[pr.nutrient_rows(typed.where(F.col("kind") == k), k, day) for k in ("fruit", "vegetable")]
    )
    _run(out.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint))
    return spark.read.parquet(output_dir).select(*pr.SILVER_COLUMNS)
