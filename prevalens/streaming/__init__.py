"""Structured Streaming jobs that incrementally update tables as uploads, estimates and scores arrive.

Estimates for past years arrive weeks late, replays can occur at any time, and backfilled files have
old timestamps. The jobs therefore use no watermarks, and the source tracks every file it has read.
The trade-off is that state grows with the number of distinct records, so per-record state is kept
small and stored in RocksDB rather than on the heap.
"""
