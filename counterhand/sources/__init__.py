"""I/O for input tables, CSV uploads, request bodies and stored results."""
