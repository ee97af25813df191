"""Data sources and sinks: paginated services, input tables and lakehouse layers."""
