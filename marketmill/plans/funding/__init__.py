"""Startup funding rounds extracted from a stored crawl of a company directory."""
