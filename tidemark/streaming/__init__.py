"""Structured Streaming jobs. Each reads a table as a stream, keeps its progress
in a checkpoint under the session's shared folder, and can be stopped and
restarted without loss or double counting."""
