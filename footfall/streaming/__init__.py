"""Structured Streaming versions of the incremental jobs.

Each query reads its input folder as a file stream, keeps its state in the
streaming state store under a checkpoint in the shared folder, and writes
through an exactly-once sink, so a stopped query resumes from its checkpoint
without losing or double-counting rows.
"""
