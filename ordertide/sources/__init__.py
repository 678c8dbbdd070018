"""Data sources and sinks: topics, order files, archives and persisted tables."""
