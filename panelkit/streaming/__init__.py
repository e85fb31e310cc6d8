"""Structured Streaming jobs that keep the panel tables current as extracts
and late corrections arrive.

Every sink writes one folder per micro-batch (``batch_id=<n>``) in overwrite
mode, so a batch replayed after a failure or restart replaces its own output
instead of duplicating it; the checkpoint records which batches are done.
Readers resolve the tables by taking, per key, the latest batch.
"""
