"""Pipeline stages of a data product, which exchange data through persisted tables."""
