"""Readers for stored tables and for files submitted by sites."""
