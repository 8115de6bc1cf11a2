"""Structured Streaming jobs that incrementally update stored tables.

Treasury data can arrive days late and must still be processed, so no job drops late rows with a watermark. Results
keyed by entity (a balance, price or quote) use Spark's state store. Results keyed by time would cause unbounded
state growth, so each micro-batch is instead aggregated independently and merged into the stored table.
"""
