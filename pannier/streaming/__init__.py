"""Streaming jobs.

Basket lines and requests can arrive days late or duplicated and must still be processed exactly once,
so no watermark could safely evict their state. Each job therefore persists its state in tables instead
of on the executors, and applies each micro-batch in a single idempotent commit.
"""
