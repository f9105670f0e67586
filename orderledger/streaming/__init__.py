"""Structured Streaming jobs that incrementally update tables as files, parcel events and finance figures arrive."""
