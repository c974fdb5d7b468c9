"""decanter: a PySpark engine that turns raw liquor-sales deliveries, a holiday
calendar and monthly county temperatures into a checked star schema, and answers
retail questions over it.

Layout:

* ``decanter.functions``  Column expressions (typing, date parsing, text rules).
* ``decanter.sources``    Readers for staged tables and raw files; Parquet sinks.
* ``decanter.operators``  ``DataFrame -> DataFrame`` steps: cleansing, modelling,
  quality checks, profiling, analytics, graph and ML jobs.
* ``decanter.plans``      Jobs over a data folder: the star-schema build, the
  weekly append, and one function per named query.
* ``decanter.streaming``  Structured Streaming ingest and weekly totals.

Every operator is lazy and built from Spark SQL expressions, so Catalyst can
prune columns, push filters into the Parquet scan and plan partial aggregation.
"""

__version__ = "0.1.0"
