"""Profile, repair and report on retail transaction tables with Spark.

The package is organised by role:

* ``sources``   – declared schemas, table readers, writers and the CSV feed parser.
* ``functions`` – column expressions (price keys, calendar names, label folding).
* ``operators`` – reusable DataFrame operators (profiling, donor fills, hierarchical
  imputation, ranking, deduplication, merging, size-checked lookups).
* ``plans``     – the jobs themselves: cleaning, reports, audits, feed ingestion.
* ``streaming`` – Structured Streaming versions of the ingest, dedupe, merge and
  cleaning jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
