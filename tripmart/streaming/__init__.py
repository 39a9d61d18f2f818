"""Structured Streaming jobs that keep raw loads and metrics current as rows land."""
