"""Declared schemas, readers and writers for the telemetry tables."""
