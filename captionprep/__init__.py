"""Spark-native preparation of large multilingual image-caption corpora.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``     -- Parquet scans (tolerant, selected files with row identity),
                     ``.npy`` embedding matrices, and write-once / per-partition sinks.
* ``functions``   -- column expressions: code-point length, millions labels,
                     contiguous shard numbers, shard object names, vector maths.
* ``operators``   -- corpus operators (swap, union by name, dedup, score join,
                     seeded shuffle, rebalance), statistics (range counts, exact and
                     approximate deciles), sharding and resumption, languages,
                     embedding pairing.
* ``translation`` -- pluggable translation backends and the Arrow-batched UDF.
* ``plans``       -- the end-to-end jobs and reports, each a function of
                     ``(spark, tables_dir)``.
* ``streaming``   -- Structured Streaming versions of translate, dedup, profile,
                     score join and shard progress.
"""

__version__ = "0.1.0"
