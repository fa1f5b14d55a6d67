"""Structured Streaming jobs over points arriving from measuring sites."""
