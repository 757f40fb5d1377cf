"""Structured Streaming forms of the click jobs.

Each job reads click archive files as a stream (``readStream`` with an
explicit schema), keeps its progress and state in a checkpoint folder, and
writes each micro-batch under a folder named by its batch id, so a retried
batch overwrites its own output and a restart neither loses nor repeats work.
"""
