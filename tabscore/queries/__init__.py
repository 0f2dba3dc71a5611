"""Predefined queries over a folder of tables, each a function of ``(spark, tables)``.

``tables`` is a folder containing ``<name>.parquet`` for each table described in the README; it is
also the saved model's folder. Queries that run a job give it a new output folder under
``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, ``sql/`` contains the
equivalent statement, and the tests check that the results match.
"""
