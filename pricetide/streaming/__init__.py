"""Structured Streaming jobs: incremental ingest, dedup, statistics and price-file parsing.

All jobs keep their progress in a checkpoint folder and write each
micro-batch to its own ``batch_id=N`` partition with dynamic partition
overwrite, so a micro-batch replayed after a failure replaces its earlier
partial output instead of adding to it. Intermediate results inside a
micro-batch are persisted only for that batch; they can always be
recomputed from the batch's own input files.
"""
