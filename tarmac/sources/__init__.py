"""Readers for flight tables, CSV delivery files and literal rows."""
