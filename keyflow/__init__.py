"""keyflow: keyed sensor-reading and word-count jobs on Spark DataFrames.

The package is a set of ``DataFrame -> DataFrame`` functions that compose with
``df.transform``:

* ``functions`` - Column expressions with Java text semantics (split, UTF-16
  length, double rendering) and the reading parse rule.
* ``sources`` - readers for the readings topic, landed CSV files, text lines
  and a seeded random-walk generator, in batch and streaming form.
* ``operators`` - parsing, routing, rolling (per-row) aggregates, count
  windows, event- and processing-time windows, watermark replay with late
  data, repartitioning and user-function hooks.
* ``streaming`` - Structured Streaming forms of the same jobs, with keyed
  state where SQL window functions are not available on streams.
* ``sinks`` - payload builders and writers for text folders, message topics,
  key-value hashes, search indexes and relational upserts.
* ``plans`` - the named jobs, each a function of ``(spark, data_dir)``.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run on executors (pandas folds and
# mappers) are shipped with the task by value, so the package need not be
# installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
