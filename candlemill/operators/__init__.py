"""DataFrame-to-DataFrame transformations, independent of storage and input paths."""
