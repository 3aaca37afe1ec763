"""Replays of historical data through the streaming jobs."""
