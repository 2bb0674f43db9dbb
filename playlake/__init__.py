"""playlake: a Spark-native star-schema and serving-table builder for music listening data.

The library turns a song catalog and an app activity log into

* a five-table star schema (songplays, users, songs, artists, time) under three
  loading profiles: ``upsert`` (keyed upserts, every play kept), ``warehouse``
  (staging plus distinct-row inserts) and ``lake`` (partitioned Parquet datasets),
* keyed serving tables for session, user-session and song lookups built from the
  daily CSV exports,
* incremental landing and merging of newly arrived raw log files,
* data-quality and listening reports over the same inputs.

Every function takes and returns Spark DataFrames; nothing is collected to the
driver except bounded, explicitly checked metadata.
"""

__version__ = "0.1.0"
