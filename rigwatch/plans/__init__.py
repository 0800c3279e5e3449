"""Whole jobs over a folder of fleet tables.

``Fleet`` wires the operators together for one set of tables and one period;
``queries`` exposes each result as a job of (spark, folder); ``jobs`` holds the
jobs that land tables (nightly run, export load, control run, executive
refresh, incremental merges); ``reference_sql`` indexes the SQL statements of
each result.
"""
