"""Forecasts kept current in Spark's keyed state store, as responses land in any order.

The state holds what is known for each key, so a micro-batch reads and writes only the keys that its own
documents touch, and an older document that lands late finds what it must be compared with. Each batch adds
the new versions of its keys to a table under its batch id; a replayed batch replaces exactly its own rows.
The current rows are the newest version of every key.

* ``forecast_stream``    per hourly url, the periods of the accepted document fetched last.
* ``ride_alerts``        each fetch that made an hour fit or unfit for riding, against the fetch before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from velolake.operators.transforms import redistribute
from velolake.plans import forecasts as fc
from velolake.session import session_setting
from velolake.sources.payloads import accepted, triage, with_documents
from velolake.sources.tables import TableStore

LATEST_DOCUMENTS = "forecast_latest_documents"
RIDE_ALERTS = "forecast_ride_alerts"
BATCH = "batch_id"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LatestDocument(StatefulProcessor):
    """Keeps the document fetched last (of equally late ones, the greatest text) and returns it when it changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "fetched_us long, body string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = tuple(self.latest.get()) if self.latest.exists() else None
        landed = [pair for frame in rows for pair in zip(frame["fetched_us"].tolist(), frame["body"])]
        newest = max(landed if known is None else [known, *landed])
        if newest != known:
            self.latest.update(newest)
            yield pd.DataFrame({"url": [key[0]], "fetched_us": [newest[0]], "body": [newest[1]]})

    def close(self) -> None:
        pass


class RideAlerts(StatefulProcessor):
    """Keeps, for the hours of one location and day, whether each fetch found them rideable.

    Returns all alerts of that location and day again whenever a document touches it, and a row without
    an hour, so that a day whose last alert goes away is also written.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        # one packed value: a list state is read and written row by row
        self.fetches = handle.getValueState("fetches", "start_fetched_rideable binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.fetches.get()[0] if self.fetches.exists() else b""
        known = np.frombuffer(known, dtype="<i8").reshape(-1, 3)
        seen = np.concatenate([known, *(frame[["start_us", "fetched_us", "rideable"]].to_numpy("<i8") for frame in rows)])
        # in order of hour and fetch; periods of the same hour and fetch must all be rideable, so the unfit come first
        seen = seen[np.lexsort(seen.T[::-1])]
        seen = seen[np.append(True, (seen[1:, :2] != seen[:-1, :2]).any(axis=1))]
        if np.array_equal(seen, known):
            return
        self.fetches.update((seen.tobytes(),))
        before, after = seen[:-1], seen[1:]
        changed = (after[:, 0] == before[:, 0]) & (after[:, 2] != before[:, 2])
        start, fetched, rideable = after[changed].T.tolist()
        alerts = {"start_us": start, "fetched_us": fetched, "previous_us": before[changed, 1].tolist()}
        whole = {name: pd.array([*values, None], dtype="Int64") for name, values in alerts.items()}
        yield pd.DataFrame({"url": key[0], "start_day": key[1], **whole, "rideable": pd.array([*map(bool, rideable), None], dtype="boolean")})

    def close(self) -> None:
        pass


def _keep_versions(changes: DataFrame, store: TableStore, table: str, checkpoint: str) -> None:
    """Run the stream over all that has landed, and add each batch's changes to ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.replace_partitions(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), table, BATCH)

    with session_setting(changes.sparkSession, "spark.sql.streaming.stateStore.providerClass", STATE_STORE):
        query = (
            changes.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    query.awaitTermination()


def current_versions(store: TableStore, table: str, key: list[str]) -> DataFrame:
    """The rows that the last batch with each key wrote for it."""
    rows = store.read(table)
    last = rows.groupBy(*key).agg(F.max(BATCH).alias(BATCH))
    return rows.join(last, [*key, BATCH], "left_semi")


def drop_old_versions(store: TableStore, table: str, key: list[str]) -> None:
    """Leave only the current rows in the table. Run it now and then, while the stream is stopped."""
    store.overwrite(current_versions(store, table, key), table, [BATCH])


def _landing_documents(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # a landed file is read by few tasks however many documents it holds, so they are dealt out before they are parsed
    return accepted(triage(redistribute(reader.parquet(landing_dir), keys=["url", "fetched_at"])), "hourly")


def forecast_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, store: TableStore, checkpoint: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the latest hourly forecast of every location current; returns the snapshot's rows."""
    docs = _landing_documents(spark, landing_dir, schema, files_per_batch)
    changes = docs.select("url", F.unix_micros("fetched_at").alias("fetched_us"), "body").groupBy("url").transformWithStateInPandas(
        LatestDocument(), "url string, fetched_us long, body string", "Update", "None"
    )
    _keep_versions(changes, store, LATEST_DOCUMENTS, checkpoint)
    return latest_forecasts(store)


def latest_forecasts(store: TableStore) -> DataFrame:
    """The hourly snapshot as far as the stream has come."""
    latest = with_documents(current_versions(store, LATEST_DOCUMENTS, ["url"]), F.col("body"))
    latest = latest.withColumns({"kind": F.lit("hourly"), "fetched_at": F.timestamp_micros("fetched_us")})
    return fc.typed_periods(fc.period_rows(latest)).select(*fc.HOURLY_COLUMNS)


def ride_alerts(
    spark: SparkSession, landing_dir: str, schema: T.StructType, store: TableStore, checkpoint: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Each (url, start_time, fetched_at) at which an hour's forecast turned rideable or unfit.

    ``previous_fetch`` is the latest earlier fetch with that hour; an hour's first forecast gives no row.
    A document that lands late corrects the alerts around it.
    """
    periods = fc.typed_periods(fc.period_rows(_landing_documents(spark, landing_dir, schema, files_per_batch)))
    hours = periods.where("start_time IS NOT NULL").select(
        "url", F.unix_date(F.to_date("start_time")).alias("start_day"), F.unix_micros("start_time").alias("start_us"),
        F.unix_micros("uploaded_timestamp").alias("fetched_us"), F.coalesce(fc.is_rideable(), F.lit(False)).alias("rideable"),
    )
    changes = hours.groupBy("url", "start_day").transformWithStateInPandas(
        RideAlerts(), "url string, start_day int, start_us long, fetched_us long, previous_us long, rideable boolean", "Update", "None"
    )
    _keep_versions(changes, store, RIDE_ALERTS, checkpoint)
    return current_versions(store, RIDE_ALERTS, ["url", "start_day"]).where("start_us IS NOT NULL").select(
        "url", F.timestamp_micros("start_us").alias("start_time"), F.timestamp_micros("fetched_us").alias("fetched_at"),
        "rideable", F.timestamp_micros("previous_us").alias("previous_fetch"),
    )
