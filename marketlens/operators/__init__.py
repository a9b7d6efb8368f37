"""Reusable distributed operators: deduplication, exact quantiles, ranks, profiles, metrics."""
