"""DataFrame operators of the keyed reading and word-count jobs."""
