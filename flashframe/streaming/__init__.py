"""Incremental jobs on Structured Streaming: progress is kept in a checkpoint
folder, so a stopped job resumes where it left off."""
