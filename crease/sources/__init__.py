"""Readers for the league's tables and raw files."""
