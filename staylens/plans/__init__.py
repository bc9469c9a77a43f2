"""Multi-step jobs, each with a single entry point and its own configuration."""
