"""Streaming jobs. Each takes a source and output directory, starts a query and returns a handle.

A source is a directory where files arrive, or any streaming DataFrame. With an ``interval`` a job
keeps running; without one it processes the available data and stops. Checkpoints are stored in
the output directory, so a restarted job resumes where it stopped without losing or duplicating
rows. No job sets a watermark, because rows that arrive months late must still be processed.
"""
