"""flowsmith: labelled network-flow enrichment and ML preparation on Spark.

The library turns daily captures of labelled network flows into enriched,
ML-ready tables:

* ``sources``   read flow captures (typed Parquet or chunked CSV text), IP feed
  snapshots and the per-day store.
* ``functions`` column expressions: the attack rule, IPv4 extraction, keyed
  random draws, value cleaning, flow timestamps.
* ``operators`` DataFrame -> DataFrame steps: address pools, address
  assignment, sampling, constant-column removal, cleaning, label encoding,
  scaling, profiling, validation, models.
* ``plans``     the composed jobs: ingestion into the day store,
  preprocessing, reports.
* ``streaming`` Structured Streaming versions of validation, counting,
  enrichment and pool maintenance.
"""

__version__ = "0.1.0"
