"""normfence: learn what normal network connections look like and flag the ones far from it, on Spark.

Main entry points:

* ``normfence.jobs``: ready-to-run jobs, each ``(spark, folder)`` -> DataFrame.
* ``normfence.plans.model.fit`` and ``OutlierModel.transform``: fit a model on any
  baseline DataFrame and score batch or streaming DataFrames with it.
* ``normfence.streaming``: stream scoring, ingest and validation with
  exactly-once first deliveries.
"""
