"""Runnable jobs: each takes a Spark session and the folder holding the nine
source tables as Parquet files (``<folder>/<table>.parquet``) and returns its
result as a DataFrame. Jobs that write create their tables in a fresh
catalog database under the session's shared checkpoint folder.
"""
