"""Structured Streaming versions of the loads and refreshes.

Every query keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Sinks are either Spark's exactly-once file
sink or ``foreachBatch`` writes that are idempotent per micro-batch
(a replayed batch rewrites the same output), which together with the
checkpoint gives exactly-once results.
"""
