"""Complete jobs over a folder of alert tables.

Every job takes ``(spark, tables_dir, **parameters)`` and returns a DataFrame:
``triage`` (views and analyst queries), ``evaluation`` (model quality),
``features`` and ``training`` (model inputs and splits), ``ingest`` (raw feed),
``scoring``, ``models``, ``streaming`` and ``profiling``. Reference SQL for
many jobs lives in ``plans/sql`` (see ``reference_sql``).
"""
