"""Structured Streaming jobs.

Each job stores its tables and checkpoint under one ``out_dir`` on shared storage. When restarted with the same
directory, it resumes without losing or duplicating rows. No job sets a watermark, so late data is always
processed.

All jobs expose the same two methods. ``start`` takes the input streams, the static resources and an optional
trigger interval ``every``, and returns the running query. ``read`` returns the job's current output table.
"""
