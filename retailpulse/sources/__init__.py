"""Readers for the shop's tables and streams, and the sinks the jobs write to."""
