"""Structured Streaming jobs that keep the hourly tables and the bar table current."""
