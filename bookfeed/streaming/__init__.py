"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output directory and returns the running query.
The checkpoint is stored in that directory, so restarting with the same one resumes where the job stopped.
"""
