"""marketlake: a Spark-native market-data lake.

Turns landed price-bar and trade messages into minute quotes and typed trades, prices every trade
against the quote of its minute, loads the asset icon dimension, answers the price dashboard's
queries, and runs the lake's upkeep jobs (compaction, sensitive-data scans, threshold alarms).
Everything is expressed with DataFrame, Spark SQL and Structured Streaming operations.
"""

__version__ = "0.1.0"
