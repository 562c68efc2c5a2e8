"""Structured Streaming jobs.

Each job reads a raw table as a file stream and hands every micro-batch to
``foreachBatch``.  Rows whose keys an earlier micro-batch has stored are
dropped there, in whatever order files arrive, and the new rows or their
partial aggregate are written under a folder named for the batch id.
Rewriting the same batch id replaces its folder, so a replay after a
failure never counts twice; the final result reduces the partials.
"""
