"""Runnable jobs.

Every job takes the session and the folder holding the source tables
(``clickstream.parquet``, ``event_files.parquet``, ...), writes what it must
store under the session's output folder (see ``shoplens.session``) and returns
a DataFrame with its result.
"""
