"""Streaming jobs over folders of landed files, with durable sinks and resumable checkpoints."""
