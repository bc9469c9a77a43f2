"""Booking ingestion and cleaning, idle days, check-in reports and occupancy."""
