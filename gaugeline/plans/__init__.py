"""Runnable jobs over a folder of landed tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Jobs that persist stages write
under the session's shared work folder (see :mod:`gaugeline.session`) and
return what they wrote, read back.
"""
