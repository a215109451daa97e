"""kindred: a "related products" recommender built on Spark DataFrames and MLlib.

A web shop's product catalog and visitor clickstream go in; per-visitor
interaction ratings, an implicit-feedback ALS model chosen by MAP@5, every
product's ten most similar products and bulk lookups of those lists come out.

Layout:

* ``kindred.sources``   -- readers and writers (catalog, clickstream, model, JSON
  lookup document, run snapshots).
* ``kindred.functions`` -- column expressions (rating rules, seeded split hash,
  request parsing, vector helpers).
* ``kindred.operators`` -- DataFrame-in, DataFrame-out steps of the job.
* ``kindred.plans``     -- whole jobs that read a folder of tables and run a chain
  of operators; each takes ``(spark, tables_dir)``.
* ``kindred.streaming`` -- Structured Streaming versions of the ingest, the
  rating counts and the lookup.
"""

__version__ = "0.1.0"
