"""Table-level transformations, each a DataFrame-in, DataFrame-out function."""
