"""Structured Streaming jobs that keep tables up to date as attempts and host changes arrive."""
