"""Reusable DataFrame operators: relational helpers, series kernels, statistics, checks."""
