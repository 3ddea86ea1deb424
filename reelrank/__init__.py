"""reelrank: incremental movie-rating analytics on Spark.

Rating events arrive as JSON messages on a topic and as headerless CSV dump
files.  Each refresh folds a batch of ratings into stored per-movie means
without rereading history, re-ranks the movies with enough ratings and
publishes three leaderboards (best rated, biggest risers, biggest fallers).

Layout:

* ``functions``  column-level building blocks: exact rounding, JSON and CSV
  codecs, score quantization, hash-seeded random draws.
* ``sources``    readers and writers: raw tables, seeds, the topic, dump files,
  report files, and the snapshot store that makes refreshes replayable.
* ``operators``  DataFrame -> DataFrame operators: batch statistics, blending,
  ranking, leaderboards, audits, windows, sketches, sampling.
* ``plans``      whole jobs composed from the operators (refresh cycles,
  bootstrap, sequential application of dump files).
* ``streaming``  Structured Streaming jobs: topic ingest, dump consumption,
  running totals and the continuous refresh.
* ``jobs``       one function per named query, taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
