"""Structured Streaming jobs over the event, log, application and landing data.

Hourly counts, sessions and error counts are merged into their tables batch by
batch, so those tables hold the whole result at any time, late rows correct it, and
no window stays in a query's state.  Every query keeps its progress in a checkpoint
folder on shared storage and resumes from it after a restart.
"""
