"""Batch and streaming Spark jobs over hotel bookings, hotels and daily weather."""

__version__ = "0.1.0"
