"""Structured Streaming jobs: order upserts, hourly counts, review alerts, file landing.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off; sinks are either Spark's exactly-once file sink or
idempotent key-based upserts run from ``foreachBatch``, so a replayed
micro-batch changes nothing.
"""
