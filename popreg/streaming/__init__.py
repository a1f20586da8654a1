"""Structured Streaming jobs that keep results current as files arrive.

All jobs read a folder with Spark's file source, so the set of processed
files is recorded in the query's checkpoint: a stopped job restarted from the
same checkpoint resumes with the next unprocessed file and never reads a file
twice.  Jobs that maintain a table write each micro-batch's output under
``batch_id=<n>`` with overwrite, so a batch retried after a failure replaces
its own output instead of adding to it (exactly-once).  Readers merge the
batches (merge-on-read), which keeps every batch's write small.
"""
