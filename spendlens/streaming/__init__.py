"""Structured Streaming jobs over billing deliveries as they land."""
