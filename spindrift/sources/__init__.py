"""Readers and parsers for station files, storm CSV exports, feed snapshots and messages."""
