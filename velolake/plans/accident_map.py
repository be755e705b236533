"""Where accidents gather: zones of any shape, and map cells that stand out from chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.functions.columns import to_double
from velolake.plans import incidents as inc
from velolake.session import checkpoint_dir, source_table

REACH_DEGREES = 0.005
CELL_DEGREES = 0.01


# ---------------------------------------------------------------------------------------
# zones
# ---------------------------------------------------------------------------------------
def accident_places(silver: DataFrame) -> DataFrame:
    """Distinct coordinates with their accidents; each incident counts once a day."""
    located = silver.where("latitude IS NOT NULL AND longitude IS NOT NULL AND incident_number IS NOT NULL")
    return located.groupBy("latitude", "longitude").agg(F.count_distinct(inc.DAY, "incident_number").alias("accidents"))


def _near_pairs(places: DataFrame, others: DataFrame, reach: float) -> DataFrame:
    """Pairs of places in different cells (row, col) that are within reach of each other."""
    steps = [(a, b) for a in range(-2, 3) for b in range(-2, 3) if (a, b) != (0, 0)]
    around = F.array(*[F.struct((F.col("row") + a).alias("o_row"), (F.col("col") + b).alias("o_col")) for a, b in steps])
    others = others.select(F.col("row").alias("o_row"), F.col("col").alias("o_col"), F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon"), F.col("accidents").alias("o_accidents"))
    apart = F.sqrt((F.col("latitude") - F.col("o_lat")) ** 2 + (F.col("longitude") - F.col("o_lon")) ** 2)
    return places.select("*", F.inline(around)).join(others, ["o_row", "o_col"]).where(apart <= reach)


def accident_zones(silver: DataFrame, reach: float = REACH_DEGREES, least_per_thousand: int = 1) -> DataFrame:
    """Join places that lie close together and are dense with accidents into zones.

    A place is dense if the places within ``reach`` degrees of it, itself included, hold at least that many
    thousandths of all accidents. Dense places within reach of each other share a zone. One row per dense
    place: latitude, longitude, accidents, zone (from 1, by falling number of accidents; ties by the smallest
    coordinates) and zone_accidents. No located accidents give no rows.

    Places are put into cells so small that all places of a cell are within reach of each other, so only
    places of neighbouring cells are compared.
    """
    checkpoint_dir(silver.sparkSession)
    side = reach / 1.4143
    cell = lambda c: F.floor(F.col(c) / side)
    places = accident_places(silver).select("*", cell("latitude").alias("row"), cell("longitude").alias("col")).checkpoint()
    total = places.agg(F.sum("accidents")).first()[0] or 0
    enough = lambda held: 1000 * held >= F.lit(least_per_thousand * total)

    held = places.join(places.groupBy("row", "col").agg(F.sum("accidents").alias("held")), ["row", "col"])
    sparse = held.where(~enough(F.col("held")))
    key = ["row", "col", "latitude", "longitude", "accidents"]
    reached = _near_pairs(sparse, places, reach).groupBy(*key, "held").agg(F.sum("o_accidents").alias("more")).where(enough(F.col("held") + F.col("more")))
    dense = held.where(enough(F.col("held"))).select(key).unionByName(reached.select(key)).checkpoint()

    # every dense place is surrounded by a fixed share of all accidents, so the number of cells with
    # dense places is bounded by that share (about 50 for each time it fits into the whole), not by the data
    cells = dense.select("row", "col").distinct().collect()
    links = _near_pairs(dense, dense, reach).select("row", "col", "o_row", "o_col").distinct().collect()
    group = _joined([tuple(c) for c in cells], [((a, b), (c, d)) for a, b, c, d in links])
    names = silver.sparkSession.createDataFrame([(*c, k) for c, k in group.items()], "row long, col long, part int")
    placed = dense.join(names, ["row", "col"])
    sums = placed.groupBy("part").agg(F.sum("accidents").alias("zone_accidents"), F.min(F.struct("latitude", "longitude")).alias("corner"))
    zones = sums.select("part", "zone_accidents", F.row_number().over(Window.orderBy(F.desc("zone_accidents"), "corner")).alias("zone"))
    return placed.join(zones, "part").select("latitude", "longitude", "accidents", "zone", "zone_accidents")


def _joined(nodes: list[tuple], links: list[tuple]) -> dict[tuple, int]:
    """The number of the connected group of every node."""
    above = {node: node for node in nodes}

    def top(node: tuple) -> tuple:
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    for a, b in links:
        above[top(a)] = top(b)
    number = {node: k for k, node in enumerate(sorted({top(node) for node in nodes}))}
    return {node: number[top(node)] for node in nodes}


# ---------------------------------------------------------------------------------------
# hot spots against chance
# ---------------------------------------------------------------------------------------
def hotspot_scores(silver: DataFrame, gazetteer: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """How far the accidents around each map cell lie above or below the city's average (Getis-Ord Gi*).

    The city is every cell with a located gazetteer address. Returns cell_lat, cell_lon, accidents,
    area_accidents (the cell and the city's cells that touch it) and score, in standard deviations; NULL if
    all cells have equally many accidents or every cell touches all others. Cells with accidents send
    their number to the cells around them, so no pairs of cells are searched for.
    """
    cells = lambda rows: rows.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        F.floor(F.col("latitude") / F.lit(cell_degrees)).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(cell_degrees)).cast("long").alias("cell_lon"), "*",
    )
    key = ["cell_lat", "cell_lon"]
    counted = cells(silver).groupBy(*key).agg(F.count_distinct(inc.DAY, "incident_number").alias("accidents"))
    city = cells(gazetteer).select(*key).distinct().join(counted, key, "left").na.fill(0, ["accidents"])
    around = F.array(*[F.struct((F.col("cell_lat") + a).alias("cell_lat"), (F.col("cell_lon") + b).alias("cell_lon")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    areas = city.select("accidents", F.inline(around)).groupBy(*key).agg(F.sum("accidents").alias("area_accidents"), F.count("*").alias("w"))
    whole = city.agg(F.count("*").alias("n"), F.avg("accidents").alias("m"), F.stddev_pop("accidents").alias("s"))  # one row
    n, w = to_double("n"), to_double("w")
    spread: Column = F.when(n > 1, F.col("s") * F.sqrt((n * w - w * w) / F.nullif(n - 1, F.lit(0.0))))
    score = F.when(spread > 0, (F.col("area_accidents") - F.col("m") * w) / spread)
    return city.join(areas, key).join(F.broadcast(whole)).select(*key, "accidents", "area_accidents", score.alias("score"))


# ---------------------------------------------------------------------------------------
# jobs over a folder of landed source tables
# ---------------------------------------------------------------------------------------
def run_accident_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return accident_zones(inc.silver_all_days(spark, source_dir))


def run_accident_hotspot_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return hotspot_scores(inc.silver_all_days(spark, source_dir), source_table(spark, source_dir, "gazetteer"))
