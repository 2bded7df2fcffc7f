"""Trainable models: binning, scorecards, boosted trees, logistic regression and neural networks."""
