"""Batch jobs. Each takes a session, its inputs and an output folder, and returns its main result.

An input is a DataFrame or a path (see ``sources.inputs``). Rerunning a job overwrites its
outputs.
"""
