"""Data sources and sinks: tables, record logs, the point store and a remote database."""
