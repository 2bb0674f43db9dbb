"""Structured Streaming jobs over log files that arrive in a folder over time.

Every job reads the folder with the file source, keeps its progress in a
checkpoint folder and stops when the files present at start are processed
(``availableNow``), so it can run on a schedule; a restart resumes after the
last committed batch.  Results are read back with the functions beside each job.
"""
