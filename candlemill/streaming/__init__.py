"""Structured Streaming jobs that keep a store's tables up to date.

Corrections can arrive days late and must still be applied, so no job sets a watermark or drops late rows. Results
depend only on the set of input rows, not on their order or batch boundaries, and replaying a
micro-batch after a restart is idempotent.
"""
