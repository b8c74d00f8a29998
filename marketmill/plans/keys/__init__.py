"""Keys and constraints: keyed table loads, key lookups and input validation."""
