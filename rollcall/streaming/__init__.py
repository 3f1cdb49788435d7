"""Continuous jobs on Structured Streaming: change detection, mark upserts, daily totals and tenant ingestion.

Each job follows a raw table as a file stream, keeps its progress in a
checkpoint under the session's ``spark.checkpoint.dir`` and is run with
``trigger(availableNow=True)`` by the batch entry points, so a scheduled run
processes what has landed and stops; a restart resumes from the checkpoint.
"""
