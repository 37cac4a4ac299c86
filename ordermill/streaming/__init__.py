"""Structured Streaming jobs that update tables as files arrive, with exactly-once semantics across restarts."""
