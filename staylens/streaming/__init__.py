"""Utilities for starting streams with restartable sinks and replaying stored rows as a stream."""
