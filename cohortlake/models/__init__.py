"""Prediction and classification jobs. They take the same arguments as the jobs in ``plans``."""
