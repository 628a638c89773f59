"""Data sources and sinks: declared schemas, the landing zone and warehouse storage."""
