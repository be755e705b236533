"""velolake: bronze, silver and gold tables for a cyclists' safety dashboard, built on Spark.

Four feeds move through three layers:

* police calls      -> geocoded accident history (``plans.incidents``)
* weather forecasts -> hourly and twelve-hour forecast snapshots (``plans.forecasts``)
* branded foods     -> allow-listed nutrients with brand details (``plans.foods``)
* produce files     -> long-form fruit and vegetable nutrients (``plans.produce``)

Sub-packages:

* ``functions``  column expressions (address building, tolerant casts, text cuts)
* ``operators``  DataFrame -> DataFrame steps, joins and the quality gate
* ``sources``    readers for landed files and HTTP payloads, and the table store
* ``plans``      the pipelines and the dashboard queries composed from the above
* ``streaming``  incremental versions of the pipelines on Structured Streaming
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
