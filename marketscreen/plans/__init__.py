"""Named queries: functions of ``(spark, data_dir)`` over a directory of recorded feeds.

A query module's companion ``*_sql`` module defines the equivalent DuckDB SQL, which the
tests use as a reference.
"""
