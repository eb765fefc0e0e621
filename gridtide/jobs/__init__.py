"""Batch jobs that keep stored tables and the model registry up to date.

Each job takes ``(spark, tables_dir, output_dir=None)``, is safe to rerun after an interruption,
and returns its main result. Without ``output_dir``, it performs a trial run that writes to the
shared scratch directory.
"""
