"""Structured Streaming jobs over the listen and request logs, with
per-batch idempotent side tables (batches) so restarts and replayed
batches neither lose nor repeat rows."""
