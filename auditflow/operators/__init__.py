"""DataFrame transformations shared by batch and streaming jobs.

Each operator takes and returns DataFrames and uses built-in Spark SQL
expressions only, so Catalyst can push filters into the scans, prune
columns and fuse the steps into generated code.
"""
