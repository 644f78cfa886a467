"""Structured Streaming versions of the raw load and its consumers.

The feed tables are read as file streams. Jobs that must judge elements in feed order rather than
arrival order keep every distinct element they have seen in a stored state table and, per
micro-batch, recompute only the entities touched through the fetches in that batch; their outputs
converge to exactly what the batch jobs produce, whatever the arrival order or batch split.
"""
