"""Readers for the inputs of the jobs, in batch and streaming form."""

from keyflow.sources.feed import feed_messages, read_kafka_topic
from keyflow.sources.generator import random_walk, random_walk_stream
from keyflow.sources.landing import landed_lines, read_landing_folder, read_socket_lines, read_text_folder, read_text_lines
from keyflow.sources.tables import read_table, table_path, table_stream

__all__ = [
    "feed_messages",
    "landed_lines",
    "random_walk",
    "random_walk_stream",
    "read_kafka_topic",
    "read_landing_folder",
    "read_socket_lines",
    "read_table",
    "read_text_folder",
    "read_text_lines",
    "table_path",
    "table_stream",
]
