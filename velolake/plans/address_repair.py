"""Misspelt street names in call addresses, repaired from the gazetteer.

Known streets are indexed by what is left of them when one character is taken out. Two names are one
inserted, deleted or replaced character apart only if they share such a remainder (or one is a remainder of
the other), so a typed name finds its candidates with one equi-join instead of being compared with every
street. The index grows with the number of different streets, not with the calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.functions.columns import build_address, street_block
from velolake.plans.incidents import CITY


def remainders(name: Column) -> Column:
    """The name itself and the name without each one of its characters, each with the place that is missing.

    Places count from 1; the whole name has place 0.
    """
    size = F.length(name)
    return F.transform(
        F.sequence(F.lit(0), size),
        lambda at: F.struct(
            F.when(at == 0, name).otherwise(F.concat(name.substr(F.lit(1), at - 1), name.substr(at + 1, size))).alias("rest"),
            at.cast("int").alias("at"),
        ),
    )


def repair_names(typed: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct ``name`` in ``typed`` the known name that was meant.

    Returns name, repaired and edits: the name itself and 0 if it is known; else a known name that is one
    inserted, deleted or replaced character away and 1, the smallest such name by code point; else NULLs.
    NULL names are left out on both sides.
    """
    names = typed.select("name").where("name IS NOT NULL").distinct()
    right = known.select(F.col("name").alias("repaired")).where("repaired IS NOT NULL").distinct()
    exact = names.join(right, F.col("name") == F.col("repaired"), "left")
    wrong = exact.where("repaired IS NULL").select("name", F.inline(remainders(F.col("name"))))
    index = right.select("repaired", F.inline(remainders(F.col("repaired")))).withColumnRenamed("at", "known_at")
    # equal remainders are one replaced character apart only if the same place is missing in both,
    # or one inserted or deleted character apart if one of them is the whole name
    one_edit = (F.col("at") == F.col("known_at")) | (F.col("at") == 0) | (F.col("known_at") == 0)
    near = wrong.join(index, "rest").where(one_edit).groupBy("name").agg(F.min("repaired").alias("near"))
    return exact.join(near, "name", "left").select(
        "name",
        F.coalesce("repaired", "near").alias("repaired"),
        F.when(F.col("repaired").isNotNull(), 0).when(F.col("near").isNotNull(), 1).alias("edits"),
    )


def typed_addresses(calls: DataFrame, city: str = CITY) -> DataFrame:
    """The distinct (block, street) of all call addresses that begin with a block number."""
    street, block = street_block(build_address("block", "location", city))
    return calls.select(block.alias("block"), street.alias("street")).where("street IS NOT NULL").distinct()


def repair_addresses(typed: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Repair the street of every distinct (block, street), and place it where the gazetteer knows the block.

    Returns block, street, repaired and edits (see ``repair_names``), latitude and longitude: the smallest
    pair that the gazetteer has for the repaired street and the same block. Gazetteer rows without both
    coordinates or without a block number don't count.
    """
    street, block = street_block(F.col("address"))
    known = (
        gazetteer.where("latitude IS NOT NULL AND longitude IS NOT NULL")
        .select(block.alias("block"), street.alias("repaired"), F.struct("latitude", "longitude").alias("at"))
        .where("repaired IS NOT NULL").groupBy("block", "repaired").agg(F.min("at").alias("at"))
    )
    names = repair_names(typed.select(F.col("street").alias("name")), known.select(F.col("repaired").alias("name")))
    repaired = typed.select("block", "street").distinct().join(names.withColumnRenamed("name", "street"), "street")
    return repaired.join(known, ["block", "repaired"], "left").select(
        "block", "street", "repaired", "edits", F.col("at.latitude").alias("latitude"), F.col("at.longitude").alias("longitude"),
    )


def with_repaired_places(bronze: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Give calls that have no coordinates those of the repaired address; all other rows stay as they are.

    ``bronze`` has address, latitude and longitude. The number of rows does not change.
    """
    street, block = street_block(F.col("address"))
    keyed = bronze.withColumns({"_street": street, "_block": block})
    missing = keyed.where("latitude IS NULL AND _street IS NOT NULL").select(F.col("_block").alias("block"), F.col("_street").alias("street"))
    places = repair_addresses(missing, gazetteer).where("latitude IS NOT NULL").select(
        F.col("block").alias("_block"), F.col("street").alias("_street"), F.struct("latitude", "longitude").alias("_at"),
    )
    found = F.col("latitude").isNull() & F.col("_at").isNotNull()
    return keyed.join(places, ["_block", "_street"], "left").select(
        *[F.when(found, F.col(f"_at.{c}")).otherwise(F.col(c)).alias(c) if c in ("latitude", "longitude") else c for c in bronze.columns]
    )
