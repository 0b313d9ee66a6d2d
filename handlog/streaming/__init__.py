"""Incremental jobs on Structured Streaming.

Both jobs run ``foreachBatch`` with writes keyed by the batch id, so a batch
that is replayed after a failure overwrites its own output instead of adding
to it; the stream checkpoint records which batches are done.
"""
