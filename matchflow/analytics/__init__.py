"""Reports and audits on supply, demand and the mailing log."""
