"""Streaming jobs that incrementally update tables as sales files arrive."""
