"""All jobs and analyses as functions of ``(spark, data_dir)``, where ``data_dir`` contains table exports.

Functions that write data use a new scratch lake under ``spark.checkpoint.dir`` and return the output read back
from it, so a job can be tested on real data without affecting a production lake. Each module has a companion
``*_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
