"""The live consumer on Structured Streaming."""
