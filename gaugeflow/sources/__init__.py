"""Data sources and sinks: the API, message brokers, files, databases and tables."""
