"""Structured Streaming jobs that consume the collector's live feed.

Each job has a ``start_...`` function, which consumes a stream and keeps a stored table up to date,
and a function that reads that table. Its ``stream_...`` query processes all available messages in a
data directory and returns the result. When restarted with the same ``output_dir``, a job resumes
from its checkpoint and detects replayed batches by batch ID.

The feed has at-least-once delivery and unbounded lateness, and results must not depend on arrival
order. The jobs therefore use no watermark and keep their state off-heap in RocksDB.
"""
