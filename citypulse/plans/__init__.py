"""Whole jobs wired from the operators.  Each takes a session and the folder
holding the landed tables and returns a DataFrame."""
