"""Readers and writers: tables, CSV exports, JSON requests, databases and job outputs."""
