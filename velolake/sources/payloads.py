"""Landed HTTP responses: triage, JSON documents and link following.

Responses arrive as rows ``(url, status, body, fetched_at)``. Nothing is fetched here;
these steps turn many landed documents into typed rows at once:

* ``triage``          kind of document and a reject reason (or NULL when accepted).
* ``json_records``    a top-level JSON array -> one row per object element.
* ``json_envelope``   the array at a path inside each document -> one typed row per element.

Bodies are parsed once into Spark's VARIANT type. Fields are read with an explicit JSON
type check, so a missing key, a JSON null or a value of the wrong JSON type is NULL, and
keys are matched case-sensitively.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.session import session_setting

# JSON types accepted for each declared Spark type, as named by schema_of_variant.
_JSON_TYPES = {
    "string": ("STRING",),
    "int": ("BIGINT",),
    "bigint": ("BIGINT",),
    "boolean": ("BOOLEAN",),
    "double": ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL"),
}

# Period fields of a forecast document and their declared types.
PERIOD_FIELDS = {
    "number": "int",
    "name": "string",
    "startTime": "string",
    "endTime": "string",
    "isDaytime": "boolean",
    "temperature": "int",
    "temperatureUnit": "string",
    "windSpeed": "string",
    "windDirection": "string",
    "shortForecast": "string",
    "detailedForecast": "string",
}

# Fields of one call object in the city's active-calls feed (all text).
CALL_FIELDS = (
    "incident_number",
    "division",
    "nature_of_call",
    "priority",
    "date_time",
    "unit_number",
    "block",
    "location",
    "beat",
    "reporting_area",
    "status",
)


def document_kind(url: Column) -> Column:
    """``points`` | ``hourly`` | ``forecast`` | ``calls`` | ``other``, from the url."""
    return (
        F.when(url.contains("/points/"), "points")
        .when(url.endswith("/forecast/hourly"), "hourly")
        .when(url.endswith("/forecast"), "forecast")
        .when(url.contains("/resource/calls.json"), "calls")
        .otherwise("other")
    )


def _path(doc: Column, path: str) -> Column:
    return F.variant_get(doc, path, "variant")


def typed_value(value: Column, spark_type: str) -> Column:
    """A VARIANT value as ``spark_type`` only when its JSON type matches; NULL otherwise."""
    json_type = F.schema_of_variant(value)
    ok = F.lit(False)
    for k in _JSON_TYPES[spark_type]:
        ok = ok | (json_type.startswith(k) if k == "DECIMAL" else json_type == k)
    return F.when(value.isNotNull() & ok, F.try_variant_get(value, "$", spark_type))


def typed_field(doc: Column, path: str, spark_type: str) -> Column:
    """Read ``path`` as ``spark_type`` only when its JSON type matches; NULL otherwise."""
    return typed_value(_path(doc, path), spark_type)


def text_field(doc: Column, path: str) -> Column:
    """Read ``path`` as text: strings as they are, numbers and booleans as written;
    a missing key or JSON null gives NULL."""
    return F.try_variant_get(doc, path, "string")


def with_documents(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``doc``: the JSON text parsed into a VARIANT, NULL if it isn't exactly one complete value.

    A key may stand twice in an object (the last one counts), whatever the session's own setting is.
    """
    # the parser stops after the first complete value, so the text is put into an array before its own
    # checksum: only if the text ends where it should is the checksum the second element
    check = F.xxhash64(text)
    boxed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    with session_setting(rows.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        staged = rows.withColumns({"_boxed": boxed, "_check": check})
    complete = F.try_variant_get("_boxed", "$[1]", "bigint") == F.col("_check")
    doc = F.when(complete, F.try_variant_get("_boxed", "$[0]", "variant"))
    # exploded, so that Spark doesn't parse the text again for each condition on the document
    return staged.select(*rows.columns, F.explode(F.array(doc)).alias("doc"))


def triage(responses: DataFrame, keep_document: bool = True) -> DataFrame:
    """Classify every response; rejected rows are kept with their reason.

    reject_reason, first that applies: ``status`` (not 200), ``unparsable`` (NULL body or
    not complete JSON), ``missing_link`` (a location document without
    ``properties.forecast``), ``empty`` (a forecast without a non-empty
    ``properties.periods`` array, or a call page that is not a non-empty array).
    Adds ``kind``, ``reject_reason`` and, with ``keep_document``, the parsed ``doc``.
    """
    staged = with_documents(responses.withColumn("kind", document_kind(F.col("url"))), F.col("body"))
    link = _path(F.col("doc"), "$.properties.forecast")
    periods = F.try_variant_get(F.col("doc"), "$.properties.periods", "array<variant>")
    page = F.try_variant_get(F.col("doc"), "$", "array<variant>")
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(F.col("doc").isNull(), "unparsable")
        .when(
            (F.col("kind") == "points") & (link.isNull() | F.is_variant_null(link)),
            "missing_link",
        )
        .when(
            F.col("kind").isin("hourly", "forecast")
            & (periods.isNull() | (F.size(periods) == 0)),
            "empty",
        )
        .when((F.col("kind") == "calls") & (page.isNull() | (F.size(page) == 0)), "empty")
    )
    out = staged.withColumn("reject_reason", reason)
    if not keep_document:
        out = out.drop("doc")
    return out


def accepted(triaged: DataFrame, *kinds: str) -> DataFrame:
    """Accepted responses of the given kinds."""
    cond = F.col("reject_reason").isNull()
    if kinds:
        cond = cond & F.col("kind").isin(list(kinds))
    return triaged.where(cond)


def json_records(docs: DataFrame, fields: Mapping[str, str] | tuple, keep: tuple = ()) -> DataFrame:
    """A top-level JSON array per document -> one row per element that is an object.

    ``fields`` maps key -> Spark type, or is a tuple of keys read as text. Other keys are
    ignored; repeats are kept.
    """
    items = docs.select(
        *keep, F.explode(F.try_variant_get(F.col("doc"), "$", "array<variant>")).alias("item")
    ).where(F.schema_of_variant(F.col("item")).startswith("OBJECT"))
    return items.select(*keep, *_field_columns(F.col("item"), fields))


def json_envelope(
    docs: DataFrame, path: str, fields: Mapping[str, str], keep: tuple = ()
) -> DataFrame:
    """The array at ``path`` inside each document -> one typed row per element."""
    items = docs.select(
        *keep, F.explode(F.try_variant_get(F.col("doc"), path, "array<variant>")).alias("item")
    )
    # look each key up once, then type-check the looked-up value
    values = items.select(
        *keep, *[_path(F.col("item"), f"$['{name}']").alias(f"__v_{name}") for name in fields]
    )
    return values.select(
        *keep, *[typed_value(F.col(f"__v_{name}"), t).alias(name) for name, t in fields.items()]
    )


def _field_columns(item: Column, fields) -> list[Column]:
    if isinstance(fields, Mapping):
        return [
            typed_field(item, f"$['{name}']", spark_type).alias(name)
            for name, spark_type in fields.items()
        ]
    return [text_field(item, f"$['{name}']").alias(name) for name in fields]
