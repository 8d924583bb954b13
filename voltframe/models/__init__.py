"""Learners, baselines and evaluation over the chronological split of the feature table."""
