"""Landed tables, file readers and the sinks that report what they wrote."""
