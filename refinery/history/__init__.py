"""Rebuild the history that silver and gold overwrite, using the bronze log.

The log can be heavily skewed towards a default id or a national service, so window functions here
never run on raw rows. Each chapter is first aggregated to one narrow row per ingest timestamp or
per run, and a ``Timeline`` splits any window partition that is still too large for one task.
"""
