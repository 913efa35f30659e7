"""Data sources and sinks: input tables, evidence folders and stored results."""
