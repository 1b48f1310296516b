"""Reusable distributed operators: surrogate keys, size-checked dimension
lookups, top-n with ties, and column profiling."""
