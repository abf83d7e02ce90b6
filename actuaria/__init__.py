"""actuaria: insurance analytics on Apache Spark.

The package turns raw insurance change feeds (customers, policies, claims,
agents, payments), telematics sensor logs and security/privacy/job logs into
silver tables, gold marts, scores, forecasts, quality reports and governed
views.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans and distributes the work.

Layout:
    sources/    reading tables and change feeds, fixed schemas
    functions/  reusable Column builders (ladders, ratios, dates, masks)
    operators/  business operators grouped by domain
    streaming/  Structured Streaming runners for the stream-shaped jobs
    plans/      end-to-end jobs taking (spark, base_path)
"""

__version__ = "0.1.0"
