"""Batch jobs that load points, join them and write the results to tables.

Functions named ``run_...`` are entry points with explicit inputs and an output directory. Functions
that take ``(spark, data_dir)`` are built-in queries over the tables in a data directory; those that
write data use a new directory under ``spark.checkpoint.dir``.
"""
