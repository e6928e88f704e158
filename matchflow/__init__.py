"""Spark pipelines that match health workers to facilities with staffing needs and run the mailings."""

__version__ = "0.1.0"
