"""Import, audit, conversion and export of delimited files."""
