"""Structured Streaming jobs that update facts, aggregates and alerts as extract files arrive.

They apply the same model functions as the batch jobs. None sets a watermark, because late-arriving
rows must never be dropped. Offsets and state are checkpointed alongside the output, and every write
is idempotent, so a stopped job resumes without losing or duplicating rows.
"""
