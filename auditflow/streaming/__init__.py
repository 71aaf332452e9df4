"""Structured Streaming jobs over request and log files as they arrive.

Every job reads files with a fixed schema, de-duplicates by id with
checkpointed state (a copy that arrives later, or after a restart, is
recognised), and writes its result so that a restart from the checkpoint
neither loses nor repeats anything.  There is no watermark: the reports
count late rows in full, however late, so id state is kept for the life of
the query (use the RocksDB state store provider for large state).
"""
