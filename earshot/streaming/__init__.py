"""Streaming jobs.

These are called like the batch jobs. Each call processes the files that arrived since the last call
with the same ``output_dir`` and returns the current table. Set ``follow`` to a trigger interval
such as ``"1 minute"`` to keep the job running and poll for new files at that interval.
"""
