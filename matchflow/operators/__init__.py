"""General-purpose DataFrame operators that give exact results and keep tasks balanced under key skew."""
