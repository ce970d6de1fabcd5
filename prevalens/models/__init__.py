"""Models with separate fit and apply steps.

Survey features are mostly categorical, so many rows are identical. Iterative solvers therefore run on
pre-aggregated *cells*: the distinct combinations of features and label, with the row count as ``weight``.
This gives the same fit as the raw rows, which are scanned only once. Forests draw each tree's
sample from the same counts.
"""
