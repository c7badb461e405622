"""Structured Streaming forms of the jobs.

Outputs in arrival order (running maxima, count windows, running word counts,
and windows and sessions with a late output) run the batch operators on every
micro-batch and carry a few rows per key from one to the next (``carried``,
``windowed``). The random walk is a keyed state fold. Word totals use Spark's
own streaming aggregation.
"""
