"""I/O for input tables, vendor feeds, raw downloads and output directories."""
