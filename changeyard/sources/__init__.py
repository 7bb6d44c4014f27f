"""Sources and sinks: extracts, landing folders, raw tables, published models."""
