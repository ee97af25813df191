"""Health reports for fetches, services, the raw log and the published product."""
