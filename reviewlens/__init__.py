"""Product-review analytics on Spark.

Cleans raw review records, audits what cleaning removes, derives length,
calendar and rating-based sentiment columns, and computes reports on ratings,
products, helpfulness, purchase types and trends over time. Every operator is
a lazy ``DataFrame -> DataFrame`` transformation built from Spark's own
functions, so Catalyst plans, prunes and parallelises the work.

Sub-packages:

* ``functions`` - reusable column expressions (labels, rounding, time parts).
* ``sources``   - readers and writers: tables, JSON Lines review files, CSV
  result tables, the processed-summary fallback and saved results.
* ``operators`` - cleaning, reports, top-k, findings, metadata enrichment and
  the text sentiment model.
* ``plans``     - named jobs over a folder of tables and the report suites.
* ``streaming`` - Structured Streaming versions of the ingest and counts.
"""

__version__ = "0.1.0"
