"""Parsing and event-time window aggregations for a text feed of price ticks."""
