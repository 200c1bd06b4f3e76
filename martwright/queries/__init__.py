"""Built-in queries. Each takes a SparkSession and the directory containing the collector's Parquet tables.

Queries that run a job write to a scratch store and return the job's output. To persist the tables, call
the job in `martwright.plans` or `martwright.streaming` with your own store. Queries that can be expressed
in plain SQL have an equivalent statement in `sql/<module>/<function>.sql`.
"""
