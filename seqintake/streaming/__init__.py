"""Structured Streaming jobs over tables that keep growing."""
