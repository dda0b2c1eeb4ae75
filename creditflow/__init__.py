"""creditflow: loan-risk data work on Spark.

Composable DataFrame operators that take raw loan deliveries to cleaned
tables, risk features, default-rate summaries, column profiles, balanced
and split training sets, and evaluated MLlib models.

Sub-packages:

* ``creditflow.sources``   -- readers and writers (CSV, Parquet, JSON, ORC, JDBC)
* ``creditflow.functions`` -- column expressions (ratios, bands, flags, text parsing,
  seeded hashes)
* ``creditflow.operators`` -- DataFrame-to-DataFrame operators (cleaning, aggregation,
  profiling, sampling, encoding, metrics, models)
* ``creditflow.plans``     -- batch jobs and reports built from the operators
* ``creditflow.streaming`` -- Structured Streaming forms of the jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
