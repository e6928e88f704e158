"""Allocate each candidate to at most one facility."""
