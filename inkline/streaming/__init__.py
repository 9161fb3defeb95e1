"""Structured Streaming jobs whose micro-batches reuse the batch operators.

State is kept as per-batch versions in shared storage (``state``), so a
replayed micro-batch rewrites exactly what it wrote before.
"""
