"""Streaming versions of the reports, kept current as rows arrive."""
