"""Whole jobs over a folder of Parquet tables: one function per published query.

Each function takes a SparkSession and the folder holding ``<table>.parquet`` files and
returns a DataFrame; nothing is collected. Jobs that write (metric tables, quarantines, keyed
stores) write under the session's shared checkpoint folder and return what they wrote.
"""
