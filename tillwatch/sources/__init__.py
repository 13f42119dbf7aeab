"""Data sources and sinks: brokers, tables, the lake layout and scratch storage."""
