"""Predefined queries. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet inputs.

Queries that write data use a new folder under ``spark.checkpoint.dir``, which isolates them from
each other and from any production warehouse. Each module's ``*_sql`` counterpart is a reference
implementation in plain DuckDB SQL, and the tests compare the two.
"""
