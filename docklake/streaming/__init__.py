"""Structured Streaming jobs: the producer, the consumer and the live tables updated from the topic."""
