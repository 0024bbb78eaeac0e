"""enrollflow: search -> view -> enrollment funnel analytics on Spark.

The package turns uploaded course-platform activity logs into stored search, view and
enrollment facts, and computes the funnel KPIs, course, category and keyword tables,
time trends, statistics and rule-based insights over those facts.

Layout:

* ``functions``  column expressions (text, numbers, time, actions) shared by everything.
* ``sources``    table readers and writers: parquet fact tables, CSV and workbook logs,
                 the per-dataset fact store and the profile catalog.
* ``operators``  ``DataFrame -> DataFrame`` analyses; every result is a lazy frame.
* ``plans``      ready-made jobs of ``(spark, root)`` that read the tables under ``root``
                 and run one analysis, plus SQL that states the same result for checks.
* ``streaming``  Structured Streaming versions of the funnel counts, the daily trend
                 and incremental ingest.
"""

__version__ = "0.1.0"
