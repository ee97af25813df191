"""Structured Streaming jobs for the pipeline stages and monitors.

Late rows are never dropped unless a monitor is given a ``lateness`` threshold. Each function
declares its tables and returns a ``StreamJob``: ``start`` runs it in the background, and
``catch_up`` processes the available data. Both resume from the product's checkpoint for that job.
"""
