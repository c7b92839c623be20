"""Data sources and sinks: input tables, the message topic, keyed tables and saved models."""
