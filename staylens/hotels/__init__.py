"""Hotel data: the register and its CSV ingestion, the hotel topic, and hotel clustering."""
