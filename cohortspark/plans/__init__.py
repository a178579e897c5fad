"""Trial analyses, defined as functions from tables to DataFrames. They do not publish their results."""
