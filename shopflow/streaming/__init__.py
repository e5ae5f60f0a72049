"""Structured Streaming versions of the shop's jobs.

Every streaming job reads topic tables as file streams with the declared
schema, removes redelivered copies with a stateful de-duplication on seq,
and writes through ``foreachBatch`` into sinks that are idempotent per
batch id, with a checkpoint so a stopped job resumes without loss or
repeats.  ``run_available`` processes what has arrived and stops, which is
also how a scheduled incremental job runs.
"""
