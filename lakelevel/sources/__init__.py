"""Data sources and sinks: databases, catalog tables, directories and text exports."""
