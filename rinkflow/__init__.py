"""rinkflow: a Spark-native loader and model builder for ice-hockey game feeds.

The library turns raw schedule and play-by-play responses into a keyed raw
table (``game_data``), a date-partitioned JSON lake, and five typed model
tables (``stg_games``, ``games``, ``teams``, ``roster``, ``plays``), and runs
audits and analytics over them. Every job is a function from DataFrames to
DataFrames; I/O happens only at the edges (``sources``, ``sinks``).
"""

__version__ = "0.1.0"
