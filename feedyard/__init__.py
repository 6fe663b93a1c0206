"""feedyard: ingest, check and summarise multi-vendor XML news feeds on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and ``Column -> Column``
functions. Vendor mappings, rule sets, aliases and stage lists are data (small
configuration tables), so nothing is tied to one vendor or one layout.

Layers:

* ``feedyard.sources``   -- landing-area scans, XML record extraction, JDBC serving.
* ``feedyard.functions`` -- column expressions: whitespace, title case, strict dates.
* ``feedyard.operators`` -- relational building blocks: vendor joins, normalisation,
  validation, duplicate claims, similarity joins, connected components, run ledger.
* ``feedyard.plans``     -- the batch jobs (ingest, silver, gold, publish, reports).
* ``feedyard.streaming`` -- the same jobs as Structured Streaming queries.
* ``feedyard.jobs``      -- entry points taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
