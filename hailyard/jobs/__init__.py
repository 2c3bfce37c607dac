"""Batch jobs that write to a warehouse. Each validates before writing and can be safely restarted."""
