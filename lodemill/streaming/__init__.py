"""Structured Streaming jobs that update results incrementally as files arrive.

Each job stores its checkpoints and results under one output directory. When restarted with the same directory, it
resumes from its checkpoints with exactly-once semantics.
"""
