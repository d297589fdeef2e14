"""Batch jobs over the flight tables.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also
take ``output_dir``. Each ``<module>_sql`` module is an independent DuckDB SQL reference implementation
of ``<module>``, which the tests compare the job results against.
"""
