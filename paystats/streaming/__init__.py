"""Structured Streaming versions of the ingestion jobs.

Each stream reads landed data with the file source, processes every micro-batch with the same
DataFrame functions as the batch jobs, and appends to stored tables through ``foreachBatch``. A
micro-batch repeated after a failure adds nothing twice, and the checkpoint lets a stopped stream
resume at the first unprocessed file. A store belongs to one checkpoint.
"""
