"""Skew-tolerant DataFrame transformations: no patient's, episode's or bed's rows have to fit in a single task."""
