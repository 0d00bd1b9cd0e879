"""Structured Streaming jobs.

Each job takes a session, a topic source, an ``output`` folder for its tables and checkpoint, and a
:class:`~logwarden.streaming.runner.RunMode`. A job restarted with the same folder resumes from its
checkpoint. Each ``_sql`` module holds the reference SQL for the corresponding job module.
"""
