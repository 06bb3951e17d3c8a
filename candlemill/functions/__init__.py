"""Spark SQL expression builders shared by the operators.

Expressions are SQL strings that can be passed directly to `selectExpr` and `where`, or converted to columns for
`select` and `agg` with `to_named_columns`. Each string takes a single JVM call regardless of its size, which
keeps plans with hundreds of expressions quick to build.
"""
