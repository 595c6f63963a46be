"""Persisted tables that are updated incrementally from streams or CSV deliveries."""
