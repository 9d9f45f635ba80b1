"""Whole jobs over a data folder, one function per named query.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<name>.parquet``) and returns a DataFrame.  Jobs that must
leave written output (parsed tables, models, stream results) write below the
session's work folder and return the table read back.
"""
