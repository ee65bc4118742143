"""Structured Streaming jobs that keep stored tables up to date.

Each function takes a streaming DataFrame and returns the running query. If ``every`` sets a trigger interval, such as
``"1 minute"``, the query runs until stopped; otherwise it processes the available data and terminates. Each job stores
its checkpoint in its output folder, so restarting it on the same folder resumes it. Use a separate folder for each job.
"""
