"""Structured Streaming jobs: ingest, live windows, stream joins and stateful operators.

Every query checkpoints under a folder it is given, so a stopped job restarts
where it left off; sinks are exactly-once (file sinks) or idempotent per
micro-batch (batch-id keyed writes).
"""
