"""Structured Streaming jobs that incrementally update tables as files, trips and profiles arrive.

Each ``start_*`` function returns the running query. Its checkpoint is stored in the warehouse, so calling
the function again resumes a stopped job where it left off, without data loss or duplicates. With
``available_now`` a job processes all available data and then stops, which suits scheduled runs.
"""
