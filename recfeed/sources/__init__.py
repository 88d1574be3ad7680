"""Input tables, delimited text readers and writers, and output locations."""
