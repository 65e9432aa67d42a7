"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and an output directory and returns a
``RunningJob``. The directory holds the job's checkpoint and tables, so a job restarted on the same
directory resumes where it stopped, with exactly-once semantics.

Each job also has an entry point that takes a session and a source. It processes all available data
and returns the result or, with ``live=True``, keeps running with a 3-second trigger interval.
"""
