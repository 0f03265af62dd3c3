"""Streaming jobs that incrementally update output tables as files arrive in an input table.

Each job stores its checkpoint next to its tables under `output`. When restarted with the same
directory, it resumes without data loss or duplicates. There are no watermarks: rows and responses
can arrive weeks late and must still be included, so results never depend on arrival order.

State that grows with the data is kept in partitioned tables rather than Spark's state store, and
a micro-batch rewrites only the partitions it affects.
"""
