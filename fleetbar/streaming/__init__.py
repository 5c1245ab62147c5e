"""Structured Streaming jobs over arriving captures.

Sinks are idempotent: every micro-batch merges its rows into the target on the
rows' key, so a batch that is replayed after a failure (the checkpoint did
not record it as done) writes nothing twice, and a restart from the
checkpoint loses nothing.
"""
