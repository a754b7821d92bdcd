"""End-to-end jobs: ``job.run_job`` for any config, and predefined jobs over the stored tables.

A predefined (``@ready_made``) job takes ``(spark, data_dir)`` and returns its result. Jobs that
write output also accept a destination, which defaults to a new folder under
``spark.checkpoint.dir``. If a ``.sql`` file of the same name exists, it contains the equivalent
DuckDB query, and the tests compare the two results.
"""
