"""Restartable Structured Streaming versions of the log, plate and text jobs.

Each job takes a streaming source DataFrame (see ``runner.table_stream``), an
output folder and a checkpoint folder, and processes what has arrived.  A
``read_*`` function returns the job's current result as a batch DataFrame.
"""
