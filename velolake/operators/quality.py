"""The quality gate: rules evaluated on the cluster, reported as rows, enforced before publishing.

Each rule yields report rows ``(rule, subject, observed, passed)``:

* ``columns``  subject = a required column; observed 1 if present (case-sensitive), else 0.
* ``min_rows`` subject ``*``; observed = row count; passes if at least the minimum.
* ``not_null`` subject = a column; observed = its NULL count (empty text and NaN pass).
* ``unique``   subject = the key columns joined by ``,``; observed = non-NULL keys found
  on more than one row.

Row count and NULL counts share one aggregate; key uniqueness costs one more (a partial
aggregate on the key, then a count). The schema check needs no scan. Only the report's
few rows ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Rules:
    """What a table must satisfy before it is published."""

    required: Sequence[str] = ()
    min_rows: int | None = None
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()


@dataclass
class GateReport:
    rows: list[tuple]
    failures: list[str] = field(default_factory=list)

    @property
    def passed(self) -> bool:
        return not self.failures

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, REPORT_SCHEMA)


class GateFailed(Exception):
    """Raised when any rule fails; the message names every failed rule."""

    def __init__(self, report: GateReport, table: str = ""):
        self.report = report
        where = f" for {table}" if table else ""
        super().__init__(f"quality gate failed{where}: " + "; ".join(report.failures))


def require_columns(df: DataFrame, names: Sequence[str]) -> list[tuple]:
    present = set(df.columns)
    return [("columns", n, 1 if n in present else 0, n in present) for n in names]


def require_rows(df: DataFrame, minimum: int) -> list[tuple]:
    """Minimum row count, as report rows."""
    return evaluate(df, Rules(min_rows=minimum)).rows


def require_not_null(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """No NULL in the listed columns (one aggregate for all of them), as report rows."""
    return evaluate(df, Rules(not_null=tuple(columns))).rows


def require_unique(df: DataFrame, keys: Sequence[str]) -> list[tuple]:
    """Exactly one row per non-NULL key, as report rows."""
    return evaluate(df, Rules(unique=tuple(keys))).rows


def _summary_exprs(df: DataFrame, rules: Rules) -> list[Column]:
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(rules.not_null):
        if c in df.columns:
            exprs.append(F.count_if(F.col(c).isNull()).alias(f"__null_{i}"))
    return exprs


def evaluate(df: DataFrame, rules: Rules) -> GateReport:
    """Evaluate every rule with at most two aggregates; return the report."""
    rows: list[tuple] = list(require_columns(df, rules.required))
    needs_scan = rules.min_rows is not None or rules.not_null
    if needs_scan:
        summary = df.agg(*_summary_exprs(df, rules)).first()
        if rules.min_rows is not None:
            n = int(summary["__rows"])
            rows.append(("min_rows", "*", n, n >= rules.min_rows))
        for i, c in enumerate(rules.not_null):
            if c in df.columns:
                nulls = int(summary[f"__null_{i}"])
                rows.append(("not_null", c, nulls, nulls == 0))
            else:
                rows.append(("not_null", c, None, False))
    if rules.unique:
        keys = list(rules.unique)
        subject = ",".join(keys)
        if all(k in df.columns for k in keys):
            dup = duplicate_key_count(df, keys)
            rows.append(("unique", subject, dup, dup == 0))
        else:
            rows.append(("unique", subject, None, False))
    failures = [f"{r[0]}({r[1]}) observed {r[2]}" for r in rows if not r[3]]
    return GateReport(rows, failures)


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Number of non-NULL keys that occur on more than one row."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    counted = df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return int(counted.agg(F.count_if(F.col("__n") > 1).alias("d")).first()["d"])


def enforce(report: GateReport, table: str = "") -> GateReport:
    if not report.passed:
        raise GateFailed(report, table)
    return report


def report_by_group(df: DataFrame, group: str, rules: Rules) -> DataFrame:
    """The gate evaluated per batch date in one pass: one row per group with pass flags.

    Columns: ``group``, ``rows``, one ``nulls_<c>`` per not-null column, ``duplicate_keys``
    and ``passed``. Keyed uniqueness is a partial aggregate on (group, key) first, so a
    hot key never lands whole in one task.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in rules.not_null]
    base = df.groupBy(group).agg(*aggs)
    passed = F.lit(True)
    if rules.min_rows is not None:
        passed = passed & (F.col("rows") >= rules.min_rows)
    for c in rules.not_null:
        passed = passed & (F.col(f"nulls_{c}") == 0)
    if rules.unique:
        keys = list(rules.unique)
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        dups = (
            df.where(not_null)
            .groupBy(group, *keys)
            .agg(F.count(F.lit(1)).alias("__n"))
            .groupBy(group)
            .agg(F.count_if(F.col("__n") > 1).alias("duplicate_keys"))
        )
        base = base.join(dups, group, "left").withColumn(
            "duplicate_keys", F.coalesce("duplicate_keys", F.lit(0)).cast("long")
        )
        passed = passed & (F.col("duplicate_keys") == 0)
    return base.withColumn("passed", passed)


def group_profile(
    df: DataFrame, keys: Sequence[str], not_null: Sequence[str], unique: bool = False
) -> DataFrame:
    """Per key, boolean flags: no NULL in each listed column, (optionally) exactly one row,
    and at least one row. NULL keys form one group."""
    aggs = [(F.count_if(F.col(c).isNull()) == 0).alias(f"{c}_not_null") for c in not_null]
    if unique:
        aggs.append((F.count(F.lit(1)) == 1).alias("is_unique"))
    aggs.append((F.count(F.lit(1)) > 0).alias("has_rows"))
    return df.groupBy(*keys).agg(*aggs)


def require_all_true(profile: DataFrame) -> DataFrame:
    """Report rows for a profile: per boolean column, how many groups are false.

    One aggregate runs on the executors; other column types and NULL flags are ignored.
    """
    flags = [f.name for f in profile.schema.fields if isinstance(f.dataType, T.BooleanType)]
    if not flags:
        return profile.sparkSession.createDataFrame([], REPORT_SCHEMA)
    counted = profile.agg(*[F.count_if(~F.col(c)).alias(c) for c in flags])
    return counted.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit("all_true").alias("rule"),
                        F.lit(c).alias("subject"),
                        F.col(c).cast("long").alias("observed"),
                        (F.col(c) == 0).alias("passed"),
                    )
                    for c in flags
                ]
            )
        )
    )


def exists_where(df: DataFrame, predicate: Column) -> bool:
    """Whether any row matches; the scan stops at the first match."""
    return len(df.where(predicate).limit(1).collect()) > 0


def filter_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows with a NULL in any of the checked columns."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)
