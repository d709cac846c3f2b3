"""Churn model training, scoring and analysis."""
