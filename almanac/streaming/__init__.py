"""Structured Streaming jobs: the same operators while inputs keep arriving.

Every job reads a file stream, keeps its state in the state store, checkpoints
state and input position, and writes through ``foreachBatch`` into a change
log: each micro-batch writes its changed rows to its own ``batch_id=N`` folder,
overwriting it, so a batch replayed after a failure rewrites the same rows
instead of adding them twice.  The current result is the latest change per key.
"""
