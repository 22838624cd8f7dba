"""Built-in jobs, each a function ``(spark, data_dir) -> DataFrame`` over a data directory.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs never modify their data directory. To run a job against the current
state of a store, pass a ``common.OnStore`` as ``data_dir``.

``sql/`` contains reference implementations of many jobs in plain DuckDB SQL, written for clarity
rather than scale. The tests compare job output against these queries.
"""
