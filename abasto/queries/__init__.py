"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a
new directory under ``spark.checkpoint.dir``; to choose the output path, call the job in
``abasto.plans`` or ``abasto.streaming`` directly. Each ``*_sql`` module holds the DuckDB SQL
reference implementations that the tests compare the corresponding queries against.
"""
