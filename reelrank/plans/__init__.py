"""The jobs. Each reads the tables in ``data_dir`` and returns its main result as a DataFrame.

Jobs that also write take an ``out_dir``; see `reelrank.sources.output.Output`. Where SQL can state a job's
result, the ``*_sql`` module beside it does so for DuckDB, and the tests compare the two.
"""
