"""Readers for source tables and staged files."""
