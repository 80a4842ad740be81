"""Named jobs over a folder of landed tables. Each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``bar_feed``, ``trade_feed``, ``icon_loads``, ``lake_files``, ``metric_samples`` and
``catalog_objects`` as Parquet. Jobs that write (table loads, streams, scans, compaction) write under
the session's lake root (see :mod:`marketlake.session`) and return what they wrote, read back.
"""
