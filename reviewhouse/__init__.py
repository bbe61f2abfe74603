"""Product-review analytics on Spark.

Loads gzipped JSON Lines product reviews into append-only Parquet tables,
sets bad records aside, keeps the latest version of each review, and
computes rating, product, reviewer and monthly reports over the current
reviews.  Everything runs as DataFrame / Spark SQL / Structured Streaming
plans; no data rows pass through the Spark driver.

Entry points: ``reviewhouse.jobs`` (one function per named job over a folder
of tables), ``reviewhouse.sources.warehouse.Warehouse`` (the stored tables),
``reviewhouse.plans.ingest.load_folder`` (the load command) and
``python -m reviewhouse`` (the command line).
"""
