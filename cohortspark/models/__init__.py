"""Statistical models. Spark aggregates the rows into small summary statistics, and NumPy solves using only those."""
