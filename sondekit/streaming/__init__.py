"""Structured Streaming jobs that keep landed-file tables and diagnostics current.

Both jobs use the same pattern.  Each micro-batch appends what it derived
to a table partitioned by ``batch_id``, overwriting only its own partition,
so a batch replayed after a failure rewrites the same rows instead of adding
them twice.  Readers merge on read: per key, the newest version wins.  Work
per batch is proportional to the batch, never to the whole table, and the
stream's checkpoint (in the shared checkpoint folder) records progress for
restarts.
"""
