"""Price history maintenance and analysis."""
