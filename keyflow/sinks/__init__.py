"""Sinks: a payload DataFrame per destination, and a thin writer for it.

Each sink is split in two. The payload (the exact text or rows a destination
receives) is an ordinary DataFrame that can be checked and tested. The writer
moves it: Spark's own file, Kafka and JDBC writers where they exist, and
``foreachPartition`` with an injected client otherwise, so each task opens one
connection and sends its rows in batches.
"""
