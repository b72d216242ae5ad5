"""claimsight: a healthcare-claims feature store built on Spark.

Modules: ``schema`` (column contract), ``functions`` (column expressions),
``sources`` (readers), ``operators`` (validation, quality, dedup, ranks,
modes, graphs), ``plans`` (features, store, queries, ingest, history,
models), ``streaming`` (Structured Streaming jobs) and ``jobs`` (runnable
jobs taking a session and a data folder).
"""
