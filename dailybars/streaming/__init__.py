"""Structured Streaming jobs over incoming bars and feed files.

Jobs with a two-hour lateness limit keep their state in Spark's state store, bounded by a
watermark. Jobs that accept arbitrarily late bars use a partitioned table instead, since the state
store would otherwise have to hold the entire history.
"""
