"""Structured Streaming jobs: publish landing rows as records, consume the
record stream, and keep the mart current as data arrives.

Progress lives in each query's checkpoint. Sinks are idempotent, so a
micro-batch replayed after a failure writes nothing twice: batch outputs go
to their own folders, overwritten on replay, and mart loads are merges,
which skip what is already there.
"""
