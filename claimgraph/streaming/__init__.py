"""Structured Streaming jobs for dump files, submitted triplets, questions and replies.

Each job starts a streaming query and returns it. By default the query processes all available data
and stops; with ``every="1 minute"`` it keeps running on that trigger interval. Progress is
checkpointed, so restarting from the same checkpoint resumes without data loss or duplicates.
"""
