"""For each food the foods most like it in carbohydrate, protein, fat and sugars.

The space of these four amounts is cut into boxes of about equally many foods. Every food first looks for its
neighbours in its own box; how far the last one is tells which other boxes can hold a nearer one, and only
these are searched as well. The result is exact. Foods with equal amounts are one point, so a large group of
equal foods costs as much as a single one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.plans.foods import explode_nutrients, nutrient_profile
from velolake.session import checkpoint_dir, source_table

MEASURES = ("carbohydrate", "protein", "fat", "sugars")
NEIGHBOURS = 10
BOX_POINTS = 2000
SAMPLED_PER_BOX = 20


class Boxes:
    """A balanced tree of cuts; node n has the nodes 2n + 1 (below its cut) and 2n + 2."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.axis, self.cut = np.zeros(2**levels - 1, int), np.zeros(2**levels - 1)
        parts = [sample]
        for node in range(len(self.cut)):
            part = parts[node]
            if len(part):
                self.axis[node] = np.argmax(part.max(axis=0) - part.min(axis=0))
                self.cut[node] = np.median(part[:, self.axis[node]])
            low = part[:, self.axis[node]] < self.cut[node]
            parts += [part[low], part[~low]]
            parts[node] = part[:0]

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, box) for all boxes that hold a place no farther than ``reach`` along every axis."""
        point, node = np.arange(len(points)), np.zeros(len(points), int)
        for _ in range(self.levels):
            ahead = points[point, self.axis[node]] - self.cut[node]
            low, high = ahead - reach[point] < 0, ahead + reach[point] >= 0
            point, node = np.concatenate([point[low], point[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
        return point, node


def _nearest(points: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest of ``others`` (or all) for each point, as positions and distances."""
    k, positions, distances = min(k, len(others)), [], []
    for low in range(0, len(points), 256):
        apart = np.sqrt(((points[low : low + 256, None] - others[None]) ** 2).sum(axis=2))
        order = np.argpartition(apart, k - 1, axis=1)[:, :k]
        positions.append(order)
        distances.append(np.take_along_axis(apart, order, axis=1))
    return np.concatenate(positions), np.concatenate(distances)


def nearest_points(points: DataFrame, measures: tuple[str, ...], k: int, box_points: int = BOX_POINTS) -> DataFrame:
    """For distinct points (point, measures...) the k nearest points, the point itself included.

    Returns point, near and distance. Only cuts of the space, computed from a sample of SAMPLED_PER_BOX
    points for each box, reach the driver.
    """
    measures = list(measures)
    count = points.count()
    levels = max(0, math.ceil(math.log2(max(count, 1) / box_points)))
    share = min(1.0, SAMPLED_PER_BOX * 2**levels / max(count, 1))
    sample = points.where(F.pmod(F.xxhash64("point"), F.lit(1 << 30)) < F.lit(int(share * 2**30))).select(measures).toPandas()
    boxes = Boxes(sample.to_numpy(float).reshape(-1, len(measures)), levels)
    columns = f"box long, point long, {', '.join(f'{m} double' for m in measures)}"

    def put(frames):
        for frame in frames:
            point, box = boxes.within(frame[measures].to_numpy(), np.zeros(len(frame)))  # one box each
            yield frame.iloc[point].assign(box=box)[["box", "point", *measures]]

    def own_box(frame: pd.DataFrame) -> pd.DataFrame:
        at = frame[measures].to_numpy()
        _, apart = _nearest(at, at, k)
        return frame.assign(reach=apart.max(axis=1) if apart.shape[1] == k else np.inf)

    def spread(frames):
        for frame in frames:
            point, box = boxes.within(frame[measures].to_numpy(), frame["reach"].to_numpy())
            yield frame.iloc[point].assign(box=box)

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asking.empty:
            return pd.DataFrame({"point": [], "near": [], "distance": []})
        order, apart = _nearest(asking[measures].to_numpy(), held[measures].to_numpy(), k)
        found = pd.DataFrame({
            "point": np.repeat(asking["point"].to_numpy(), order.shape[1]), "near": held["point"].to_numpy()[order.ravel()], "distance": apart.ravel(),
        })
        return found[found["distance"] <= np.repeat(asking["reach"].to_numpy(), order.shape[1])]

    placed = points.select("point", *measures).mapInPandas(put, columns).checkpoint()
    asking = placed.groupBy("box").applyInPandas(own_box, f"{columns}, reach double").mapInPandas(spread, f"{columns}, reach double")
    found = asking.groupBy("box").cogroup(placed.groupBy("box")).applyInPandas(search, "point long, near long, distance double")
    rank = F.row_number().over(Window.partitionBy("point").orderBy("distance", "near"))
    return found.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def similar_foods(profiles: DataFrame, k: int = NEIGHBOURS, box_points: int = BOX_POINTS) -> DataFrame:
    """The k nearest other foods of every food whose four amounts are all finite numbers.

    Returns fdc_id, rank (from 1), similar_id and distance (straight-line). With fewer other foods, all of
    them are returned. Ties go to the smaller point, then the smaller id.
    """
    checkpoint_dir(profiles.sparkSession)
    finite = " AND ".join(f"abs({m}) < double('infinity')" for m in MEASURES)
    foods = profiles.where(finite).select("fdc_id", *[(F.col(m) + F.lit(0.0)).alias(m) for m in MEASURES]).checkpoint()
    # of equal foods, k + 1 are enough to give each of them its k neighbours
    first = F.row_number().over(Window.partitionBy(*MEASURES).orderBy("fdc_id"))
    chosen = foods.withColumn("_first", first).where(F.col("_first") <= k + 1).groupBy(*MEASURES).agg(F.array_sort(F.collect_list("fdc_id")).alias("ids"))
    points = chosen.withColumn("point", F.col("ids")[0]).checkpoint()
    near = nearest_points(points, MEASURES, k + 1, box_points).join(points.select(F.col("point").alias("near"), "ids"), "near")
    # at most (k + 1) squared ids for each point
    ranked = near.groupBy("point").agg(F.array_sort(F.collect_list(F.struct("distance", "near", "ids"))).alias("near"))
    other = F.transform("near", lambda n: F.transform(n["ids"], lambda i: F.struct(i.alias("similar_id"), n["distance"].alias("distance"))))
    lists = ranked.select("point", F.slice(F.flatten(other), 1, k + 1).alias("others")).join(points.select("point", *MEASURES), "point")
    own = F.filter("others", lambda o: o["similar_id"] != F.col("fdc_id"))
    return foods.join(lists.drop("point"), list(MEASURES)).select("fdc_id", F.posexplode(F.slice(own, 1, k)).alias("rank", "other")).select(
        "fdc_id", (F.col("rank") + 1).alias("rank"), "other.similar_id", "other.distance"
    )


def run_similar_foods(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar_foods(nutrient_profile(explode_nutrients(source_table(spark, source_dir, "nutrient_foods"))))
