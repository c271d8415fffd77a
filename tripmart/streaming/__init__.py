"""Structured Streaming jobs that keep tables up to date between daily batch runs.

Each job takes input streams and returns a ``DataStreamWriter``; the caller sets the trigger and
starts the query. No job uses a watermark, because bookings can arrive months late and must not be
dropped.
"""
