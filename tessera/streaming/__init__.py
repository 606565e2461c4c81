"""Structured Streaming forms of the interaction jobs and the online model."""
