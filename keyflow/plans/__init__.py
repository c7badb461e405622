"""Named jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. The
modules group the jobs by what they work on:

* ``ingest`` - parsing the readings topic and landed files, quarantines,
  raw landing, merging sources;
* ``text`` - word counts and line-level maps over text lines;
* ``keyed`` - per-reading rolling aggregates, count windows, projections,
  routing and partitioning;
* ``windows`` - event- and processing-time windows, sessions, watermarks
  and late data, window hooks;
* ``delivery`` - payloads for topics, hashes, search indexes and relational
  upserts, and the random-walk generator;
* ``reports`` - gateway health, overheating episodes, the history of all
  readings;
* ``streams`` - the Structured Streaming forms, run to completion.
"""
