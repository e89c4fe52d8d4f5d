"""Data sources and sinks: tables, topics, landing folders and the dataset store."""
