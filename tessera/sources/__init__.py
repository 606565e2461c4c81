"""Readers and writers for the raw formats the jobs consume and produce."""
