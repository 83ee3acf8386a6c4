"""Predefined queries over a retailer's purchase, customer, training data and model log tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per table, and returns a
DataFrame. Any output is written to a new directory under ``spark.checkpoint.dir``. If a query can be expressed in plain
SQL, the sibling ``*_sql`` module defines its DuckDB equivalent under the query's name in uppercase.
"""
