"""Tables incrementally maintained from the request logs with Structured Streaming."""
