"""Readers for landed CSV files.

* ``csv_typed``      columns bound by position to a declared schema; the header row is
                     skipped, and a cell that is not a number becomes NULL.
* ``csv_multiline``  names from the header, quoted fields holding commas, doubled quotes
                     and newlines. A declared schema is preferred at scale (inference is
                     an extra pass over the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake.functions.columns import try_double


def csv_typed(
    spark: SparkSession,
    path: str | Sequence[str],
    names: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    """Read CSV by position: ``names`` are bound to the file's columns in order.

    Cells are read as text first and the numeric columns are cast with ``try_cast``, so
    ``-``, ``n/a``, empty cells and any other non-number become NULL instead of failing
    the job or the whole record.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = spark.read.csv(
        path, schema=schema, header=True, enforceSchema=True, multiLine=True, escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    text = set(text_columns)
    return raw.select(
        *[F.col(n) if n in text else try_double(n).alias(n) for n in names]
    )


def csv_multiline(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str | None = None
) -> DataFrame:
    """Read CSV with a header, quoted newlines and doubled quotes.

    With ``schema`` the header names must match it; without one, types are inferred.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
