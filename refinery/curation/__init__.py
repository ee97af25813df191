"""Data repair, enrichment and entity resolution for chapter records."""
