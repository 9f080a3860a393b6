"""Graph algorithms for the email graph.

Each algorithm takes an edge DataFrame with the address columns ``src`` and ``dst``, drops edges
with a null or empty endpoint, and matches addresses exactly. Iterative algorithms run eagerly.
"""
