"""Readers and writers at the edges: files, sheet exports, JDBC, landing and raw loads."""
