"""Data sources and sinks: schemas, readers and persisted tables."""
