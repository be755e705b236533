"""Spatial and weather views of the accident history.

* ``accident_clusters``     k spatial clusters of located accidents (Lloyd's algorithm).
* ``accidents_by_weather``  accidents by the hourly forecast condition in force at the
                            call hour, at the nearest forecast location.

Both need, for every row, the nearest of a small set of centres (cluster centres or
forecast locations). The centres are collected after a bounded size check and the
nearest one is chosen by a native array expression, so there is no cross join and no
Python in the per-row path.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.functions.columns import call_time, to_double, wall_clock_instant
from velolake.operators.joins import nearest_sites
from velolake.operators.quality import exists_where
from velolake.plans import forecasts as fc
from velolake.plans import incidents as inc
from velolake.session import checkpoint_dir, source_table
from velolake.sources.payloads import accepted, text_field, triage

CITY_ZONE = "America/Chicago"


def nearest(lat: Column, lon: Column, centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre by squared distance in degrees (ties: lowest index)."""
    candidates = [
        F.struct(
            ((lat - F.lit(c_lat)) ** 2 + (lon - F.lit(c_lon)) ** 2).alias("d"), F.lit(i).alias("i")
        )
        for i, (c_lat, c_lon) in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))["i"]


# ---------------------------------------------------------------------------------------
# clusters
# ---------------------------------------------------------------------------------------
def accident_points(silver: DataFrame) -> DataFrame:
    """Distinct located accidents, reduced to weighted distinct coordinates.

    Coordinates come from the gazetteer, so the weighted set is bounded by its size
    however long the history grows.
    """
    points = (
        silver.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("latitude", "longitude", "incident_number", inc.DAY)
        .distinct()
    )
    return points.groupBy("latitude", "longitude").agg(to_double(F.count(F.lit(1))).alias("w"))


def accident_clusters(silver: DataFrame, k: int = 12, max_rounds: int = 50, seed: int = 7) -> DataFrame:
    """Partition located accidents into k clusters minimising squared distance to means.

    Starts from Spark ML's k-means|| seeding and iterations on the weighted points, then
    continues plain Lloyd rounds (assign to the nearest centre, move each centre to its
    members' mean) until no point changes cluster; both phases together use at most
    ``max_rounds`` rounds (at least one check round always runs). A cluster that loses
    all members keeps its centre. Returns one row per cluster, none without located accidents.
    """
    # the rounds reuse the weighted points many times: checkpoint them to the shared folder
    # so a lost executor re-reads them instead of recomputing the whole history
    checkpoint_dir(silver.sparkSession)
    weighted = accident_points(silver).checkpoint()
    if weighted.isEmpty():
        return silver.sparkSession.createDataFrame([], "cluster int, center_lat double, center_lon double, points long")
    try:
        vectors = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(weighted)
        model = KMeans(k=k, seed=seed, maxIter=max_rounds, tol=0.0, weightCol="w").fit(vectors)
        centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
        while len(centres) < k:  # fewer distinct points than k: pad with unused centres
            centres.append(centres[-1])
        lat, lon = F.col("latitude"), F.col("longitude")
        rounds_left = max(max_rounds - model.summary.numIter, 1)
        for _ in range(rounds_left):
            step = (
                weighted.select(
                    "w", lat, lon,
                    nearest(lat, lon, centres).alias("c"),
                )
                .groupBy("c")
                .agg(
                    (F.sum(F.col("w") * lat) / F.sum("w")).alias("lat"),
                    (F.sum(F.col("w") * lon) / F.sum("w")).alias("lon"),
                )
                .collect()
            )
            moved = list(centres)
            for r in step:
                moved[r["c"]] = (float(r["lat"]), float(r["lon"]))
            changed = exists_where(weighted, nearest(lat, lon, centres) != nearest(lat, lon, moved))
            centres = moved
            if not changed:
                break
        spark = silver.sparkSession
        frame = spark.createDataFrame(
            [(i, c[0], c[1]) for i, c in enumerate(centres)], "cluster int, center_lat double, center_lon double"
        )
        members = (
            weighted.select(nearest(lat, lon, centres).cast("int").alias("cluster"), "w", lat, lon)
            .groupBy("cluster")
            .agg(
                F.sum("w").cast("long").alias("points"),
                (F.sum(F.col("w") * lat) / F.sum("w")).alias("mean_lat"),
                (F.sum(F.col("w") * lon) / F.sum("w")).alias("mean_lon"),
            )
        )
        # centres and counts come from the same assignment, also when the round limit ended the loop
        return frame.join(members, "cluster", "left").select(
            "cluster",
            F.coalesce("mean_lat", "center_lat").alias("center_lat"),
            F.coalesce("mean_lon", "center_lon").alias("center_lon"),
            F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        )
    finally:
        weighted.unpersist()


# ---------------------------------------------------------------------------------------
# accidents by forecast condition
# ---------------------------------------------------------------------------------------
def forecast_locations(triaged: DataFrame) -> DataFrame:
    """Location documents: coordinates from ``/points/<lat>,<lon>`` and the hourly url."""
    coords = F.regexp_extract(F.col("url"), r"/points/(-?[\d.]+),(-?[\d.]+)", 0)
    return (
        accepted(triaged, "points")
        .select(
            F.regexp_extract("url", r"/points/(-?[\d.]+),(-?[\d.]+)", 1).try_cast("double").alias("loc_lat"),
            F.regexp_extract("url", r"/points/(-?[\d.]+),(-?[\d.]+)", 2).try_cast("double").alias("loc_lon"),
            F.concat(text_field(F.col("doc"), "$.properties.forecast"), F.lit("/hourly")).alias("hourly_url"),
            coords.alias("_m"),
        )
        .where((F.col("_m") != "") & F.col("hourly_url").isNotNull())
        .select("loc_lat", "loc_lon", "hourly_url")
        .distinct()
    )


def nearest_location(calls: DataFrame, locations: DataFrame) -> DataFrame:
    """The hourly url of the nearest forecast location for each distinct call coordinate.

    Of equally near locations the one with the smallest url counts. Distinct coordinates come
    from the gazetteer, so the search runs once per address, not per call.
    """
    coords = calls.select("latitude", "longitude").distinct()
    points = coords.select(
        F.struct("latitude", "longitude").alias("pid"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    ).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    sites = locations.select(
        F.struct("hourly_url", "loc_lat", "loc_lon").alias("sid"), F.col("loc_lat").alias("s_lat"), F.col("loc_lon").alias("s_lon")
    )
    best = nearest_sites(points, sites, cell_degrees=0.1).select(
        F.col("pid.latitude").alias("latitude"), F.col("pid.longitude").alias("longitude"), F.col("sid.hourly_url").alias("hourly_url")
    )
    return coords.join(best, ["latitude", "longitude"], "left")


def accidents_by_weather(bronze: DataFrame, triaged: DataFrame, zone: str = CITY_ZONE) -> DataFrame:
    """Accident incidents per hourly forecast condition at their call hour; each counts once per day.

    An incident's first call with coordinates and a readable time decides. It is matched to its
    nearest forecast location; the condition is the short forecast of that location's hourly period
    holding the call time, from the latest fetch made at or before the call. ``outcome`` is
    'forecast', or says what is missing: 'no_location', 'no_call_time' or 'no_forecast', so the
    counts add up to all accident incidents.
    """
    unplaced = F.col("latitude").isNull() | F.col("longitude").isNull()
    calls = bronze.where(F.col("nature_of_call").like(inc.ACCIDENT_PATTERN) & F.col("incident_number").isNotNull()).select(
        "incident_number", inc.DAY, unplaced.alias("unplaced"),
        wall_clock_instant(call_time("date_time"), zone).alias("called_at"), "latitude", "longitude",
    )
    first = F.min(F.struct("unplaced", F.col("called_at").isNull().alias("untimed"), "called_at", "latitude", "longitude"))
    incidents = calls.groupBy("incident_number", inc.DAY).agg(first.alias("call")).select("incident_number", inc.DAY, "call.*")
    matched = incidents.join(nearest_location(incidents, forecast_locations(triaged)), ["latitude", "longitude"], "left")
    period = ["p_url", "p_start", "p_end"]
    fetches = (
        fc.all_hourly_periods(triaged)
        .where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
        .groupBy(F.col("url").alias("p_url"), F.col("start_time").alias("p_start"), F.col("end_time").alias("p_end"), F.col("uploaded_timestamp").alias("p_fetched"))
        .agg(F.max("short_forecast").alias("p_condition"))
    )
    # a fetch holds until the same period is fetched again, so a call meets one fetch, not all
    periods = fetches.select(
        "*", F.lead("p_fetched").over(Window.partitionBy(*period).orderBy("p_fetched")).alias("p_until"),
        F.floor(F.unix_seconds("p_start") / 3600).alias("p_bucket"),
    )
    # an hourly period holding the call starts in the call's epoch hour or the one before,
    # so two equi-join buckets per call find it without depending on any time zone
    hour = F.floor(F.unix_seconds("called_at") / 3600)
    keyed = matched.withColumn("bucket", F.explode(F.array(hour, hour - 1)))
    joined = keyed.join(
        periods,
        (keyed["hourly_url"] == periods["p_url"])
        & (keyed["bucket"] == periods["p_bucket"])
        & (periods["p_start"] <= keyed["called_at"])
        & (keyed["called_at"] < periods["p_end"])
        & (periods["p_fetched"] <= keyed["called_at"])
        & (periods["p_until"].isNull() | (keyed["called_at"] < periods["p_until"])),
        "left",
    )
    per_incident = joined.groupBy("incident_number", inc.DAY, "unplaced", "untimed").agg(
        F.max_by("p_condition", F.struct("p_fetched", "p_condition")).alias("short_forecast")
    )
    outcome = (
        F.when(F.col("unplaced"), "no_location").when(F.col("untimed"), "no_call_time")
        .when(F.col("short_forecast").isNull(), "no_forecast").otherwise("forecast")
    )
    return per_incident.groupBy(outcome.alias("outcome"), "short_forecast").agg(F.count(F.lit(1)).alias("accidents"))


# ---------------------------------------------------------------------------------------
# jobs
# ---------------------------------------------------------------------------------------
def run_accident_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return accident_clusters(inc.silver_all_days(spark, source_dir))


def run_accidents_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    calls = source_table(spark, source_dir, "police_calls")
    gazetteer = source_table(spark, source_dir, "gazetteer")
    triaged = triage(source_table(spark, source_dir, "api_responses"))
    return accidents_by_weather(inc.bronze_calls(calls, gazetteer), triaged)
