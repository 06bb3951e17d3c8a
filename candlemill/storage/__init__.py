"""Storage layer: plain Parquet and JSON directories with atomic commits, so partial writes are never visible."""
