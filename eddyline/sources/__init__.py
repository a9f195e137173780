"""Data sources and sinks: input tables, raw feeds, stored tables, topics and databases."""
