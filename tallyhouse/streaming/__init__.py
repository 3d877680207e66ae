"""Structured Streaming jobs that update warehouse tables as files land.

Transactions can arrive years late, so watermarks would drop rows and are not used. Previously seen
keys are kept in Spark's state store, and running aggregates in the output tables themselves.
Each micro-batch writes one load per table under the batch's label, making replays idempotent.
"""
