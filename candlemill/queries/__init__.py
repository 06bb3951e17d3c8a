"""Job entry points that take a Spark session and a data directory and return the job's result.

The data directory holds the input tables defined in `sources.tables` and is read-only: stateful jobs create a new
store in the cluster's shared working directory. Each `<area>_sql` module is a DuckDB SQL reference implementation
of the matching `<area>` module, written independently of the Spark code. The tests compare the two.
"""
