"""Predefined jobs that run on a directory of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write files
take an ``output_dir``, which defaults to a new directory on the cluster's shared storage.
Jobs that use a saved model take a ``model_dir``, which defaults to ``data_dir``.

Each ``*_sql`` module is a plain DuckDB SQL reference implementation of its sibling module.
The tests compare their results.
"""
