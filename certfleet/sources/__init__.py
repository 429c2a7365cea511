"""Data sources and sinks: tables, shared directories and the network."""
