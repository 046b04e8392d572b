"""Fitting, tuning, saving and applying the boosted-tree demand model."""
