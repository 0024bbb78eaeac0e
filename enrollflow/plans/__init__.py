"""Ready-made jobs of (spark, root): read the tables under root and run one analysis.

Where a result can be stated in SQL, the module also holds that SQL as a constant; the
tests run it with DuckDB over the same parquet tables and compare.
"""
