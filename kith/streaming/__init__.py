"""Structured Streaming jobs.

Each job reads its input as a stream, keeps its progress in a checkpoint
folder (so a restart neither loses nor repeats rows) and maintains a result
table after every micro-batch.  ``start_*`` functions return the running
StreamingQuery; the query functions in :mod:`kith.streaming.queries` run a
job over everything currently in a tables folder and return the result table.
"""
