"""Batch jobs that read and update a store. Each is safe to rerun or to restart after an interruption."""
