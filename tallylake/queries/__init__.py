"""Built-in queries. Each takes ``(spark, folder)``, where ``folder`` is a lake root or an export.

That folder is never modified. A query that runs a job does so in a scratch lake under
``spark.checkpoint.dir`` and builds its result from the job's output. Where a query has a SQL
equivalent, it is in ``sql/<query>.sql``.
"""
