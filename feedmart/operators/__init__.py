"""Reusable DataFrame operators: newest row per key, runs of equal values, gap sessions,
dense identities, per-group top-k, graph algorithms and sketches."""
