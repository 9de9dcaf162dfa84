"""Readers and sinks: source extracts, the access log, JDBC and the lake layers."""
