"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator over DataFrames; ``jobs`` applies the operators
to the ``documents`` and ``pages`` tables and returns compact digests of their
results. Nothing else in the package depends on this subpackage.
"""
