"""Streaming jobs that incrementally update stored tables as trip files arrive."""
