"""Text corpus preparation for language model training: filters, deduplication, archives and batching.

Nothing else in the library imports this subpackage.
"""
