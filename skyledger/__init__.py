"""A daily weather warehouse on Spark: ingestion, dashboard queries, audits and climate analyses.

The packages are layered in this order, each building on the previous ones:

- ``functions``: column expressions.
- ``operators``: DataFrame-to-DataFrame transformations.
- ``sources``: input tables, the weather service and warehouse storage.
- ``plans``: end-to-end batch jobs that read, transform and write.
- ``streaming``: jobs that update tables incrementally as files arrive.
"""
