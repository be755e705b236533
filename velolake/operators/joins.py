"""Enrichment joins.

No side is broadcast by hint: Spark's size estimates and adaptive execution choose between a
broadcast and a shuffled join at run time, by bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions.columns import comparison_text
from velolake.operators.quality import exists_where
from velolake.session import checkpoint_dir


def left_enrich(fact: DataFrame, dimensions: Sequence[DataFrame], key: str) -> DataFrame:
    """Chained left outer equi-joins on ``key``; the fact's key is kept.

    No match gives NULLs; duplicate dimension keys multiply fact rows.
    """
    out = fact
    for dim in dimensions:
        out = out.join(dim, on=key, how="left")
    return out


def heavy_keys(counts: DataFrame, key: str, count: str, share: float = 0.001) -> list:
    """Keys that hold more than ``share`` of all rows, given each key's ``count``: at most 1 / share of them."""
    total = counts.agg(F.sum(count)).first()[0] or 0
    return [row[0] for row in counts.where(F.col(count) > share * total).select(key).collect()]


def join_salted(fact: DataFrame, dimension: DataFrame, key: str, heavy: Sequence, salts: int, how: str = "inner") -> DataFrame:
    """Equi-join in which the rows of ``heavy`` keys are dealt over ``salts`` tasks; all others join as usual.

    Only the few dimension rows of heavy keys are copied, once for each salt. A fact row's salt is a hash of
    its values, so a task that is run again deals the same rows.
    """
    is_heavy = F.coalesce(F.col(key).isin(list(heavy)), F.lit(False))
    dealt = fact.withColumn("_salt", F.when(is_heavy, F.pmod(F.xxhash64(*fact.columns), F.lit(salts)).cast("int")).otherwise(0))
    copies = F.when(is_heavy, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(dimension.withColumn("_salt", F.explode(copies)), [key, "_salt"], how).drop("_salt")


def gazetteer_index(gazetteer: DataFrame, address: str = "address") -> DataFrame:
    """One row per normalised address: the smallest usable (latitude, longitude) pair and
    the number of usable rows. Rows with a NULL coordinate are not usable.

    ``min(struct(lat, lon))`` is a partial aggregate, so duplicated addresses are reduced
    on each executor before the shuffle.
    """
    usable = gazetteer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return usable.groupBy(comparison_text(address).alias("geo_key")).agg(
        F.min(F.struct("latitude", "longitude")).alias("geo"),
        F.count(F.lit(1)).alias("candidates"),
    )


def geocode_lookup(
    df: DataFrame, address: str, gazetteer: DataFrame, with_candidates: bool = False
) -> DataFrame:
    """Add ``latitude`` and ``longitude`` from a gazetteer; both NULL on a miss.

    A left join on the normalised address against the reduced gazetteer (one row per
    key), so the row count never changes. A NULL address matches nothing.
    """
    index = gazetteer_index(gazetteer)
    joined = df.join(index, comparison_text(address) == F.col("geo_key"), "left")
    extra = [F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates")] if with_candidates else []
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.col("geo.latitude").alias("latitude"),
        F.col("geo.longitude").alias("longitude"),
        *extra,
    )


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    cell_degrees: float = 0.01,
    max_levels: int = 32,
) -> DataFrame:
    """Exact nearest site for every point, by squared distance in degrees, at any scale.

    ``points`` has ``pid, lat, lon``; ``sites`` has ``sid, s_lat, s_lon`` (ties go to the
    smallest ``sid``). Search runs level by level with doubling cell sizes: each point
    probes the 3 x 3 block of cells around its own, and is settled once its best site
    is closer than the cell size, because every site outside the block is at least one
    cell away. Unsettled points go on to the next, coarser level, so each level costs
    nine probes per remaining point and never pairs every point with every site.
    Returns ``pid, sid, distance``; points are dropped only when there are no sites.
    """
    # sites and what each level finds are used several times: kept in the shared checkpoint folder,
    # nothing is computed twice and a lost executor re-reads instead of recomputing
    checkpoint_dir(points.sparkSession)
    sites = sites.select("sid", "s_lat", "s_lon").checkpoint()
    if not exists_where(sites, F.lit(True)):
        max_levels = 1
    settled_parts = []
    remaining = points.select("pid", "lat", "lon")
    offsets = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    for level in range(max_levels):
        size = cell_degrees * (2**level)
        cells = sites.select(
            "sid", "s_lat", "s_lon",
            F.floor(F.col("s_lat") / size).alias("cx"), F.floor(F.col("s_lon") / size).alias("cy"),
        )
        probes = remaining.select(
            "pid", "lat", "lon",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            (F.floor(F.col("lat") / size) + dx).alias("cx"),
                            (F.floor(F.col("lon") / size) + dy).alias("cy"),
                        )
                        for dx, dy in offsets
                    ]
                )
            ).alias("cell"),
        ).select("pid", "lat", "lon", "cell.cx", "cell.cy")
        found = (
            probes.join(cells, ["cx", "cy"])
            .select(
                "pid",
                F.struct(
                    ((F.col("lat") - F.col("s_lat")) ** 2 + (F.col("lon") - F.col("s_lon")) ** 2).alias("d2"),
                    F.col("sid"),
                ).alias("c"),
            )
            .groupBy("pid")
            .agg(F.min("c").alias("best"))
        ).checkpoint()
        last = level == max_levels - 1
        settled = found.where(F.lit(last) | (F.col("best.d2") < F.lit(size * size)))
        settled_parts.append(
            settled.select("pid", F.col("best.sid").alias("sid"), F.sqrt("best.d2").alias("distance"))
        )
        remaining = remaining.join(settled.select("pid"), "pid", "left_anti").checkpoint()
        if last or not exists_where(remaining, F.lit(True)):
            break
    out = settled_parts[0]
    for part in settled_parts[1:]:
        out = out.unionByName(part)
    return out
