"""Structured Streaming jobs that keep lakehouse tables current as data arrives."""
