"""Ride-hailing analytics and data maintenance on PySpark."""
