"""Batch entry points that write their results to an output folder."""
