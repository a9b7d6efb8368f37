"""Query plans: DataFrame-to-DataFrame functions for cleaning, features, reports and models."""
