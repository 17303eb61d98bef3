"""Jobs over a data folder.

Each job is a function ``job(spark, data_dir)`` that reads the league's
tables from ``data_dir`` (one Parquet dataset per table), runs the operators
and returns the result as a DataFrame. Jobs that persist results write them
under the session's shared checkpoint folder and return what they wrote.
"""
