"""strideline: consent-aware curation of wearable telemetry on Apache Spark.

The library turns three raw feeds -- a customer registry, phone accelerometer
readings keyed by the owner's email and step-trainer device readings keyed by
device serial -- into analysis-ready tables:

* ``strideline.functions``  column expressions for time parsing and JSON lines
* ``strideline.sources``    typed readers and writers for the feeds
* ``strideline.operators``  lazy DataFrame -> DataFrame building blocks
* ``strideline.plans``      composed validation, curation and report plans
* ``strideline.streaming``  the same rules as Structured Streaming queries
* ``strideline.jobs``       ready-to-run jobs taking ``(spark, tables_path)``

Every operator is a lazy DataFrame transformation built from Spark's own
expressions; nothing collects rows to the driver.
"""

__version__ = "0.2.0"
