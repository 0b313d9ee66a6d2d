"""Readers for the landed event log and the raw landing files."""
