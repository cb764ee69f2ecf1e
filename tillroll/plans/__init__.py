"""Batch jobs and analyses, with one package per domain.

Most consist of two functions: a DataFrame transformation, and an entry point that takes
``(spark, tables_dir)`` and runs it on a directory of tables. Jobs that write output also take
``out``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
