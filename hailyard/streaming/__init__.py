"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes a streaming DataFrame and a warehouse and returns a `DataStreamWriter`; the caller sets a trigger and
starts it. No job uses a watermark, so late data is never dropped.
"""
