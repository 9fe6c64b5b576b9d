"""alertlake: security-alert analytics on Spark.

The package ingests raw alert feeds, normalises them into an alert store,
derives model features, trains and calibrates risk and anomaly models, scores
and buckets alerts in batch or as a stream, and answers the triage and
model-quality questions an operations team asks of the store.

Layout:

- ``sources``   table schemas and readers, raw-feed ingest, the Parquet store
- ``functions`` column expressions shared by many jobs (time, addresses, buckets)
- ``operators`` DataFrame -> DataFrame building blocks (views, triage, evaluation,
  features, ranking, scoring, profiling)
- ``models``    model training, calibration and the isolation forest
- ``streaming`` Structured Streaming jobs
- ``plans``     complete jobs that read a folder of tables and return a result
"""

__all__ = ["sources", "functions", "operators", "models", "streaming", "plans"]
