"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input tables are described in `walletlens.sources.tables`. Jobs that also write output take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Most modules have a companion ``*_sql`` module with reference queries in plain DuckDB SQL, which are not designed
to scale. The tests compare each job's output with its reference query.
"""
