"""Structured Streaming: lap events, live race state and exactly-once sinks."""
