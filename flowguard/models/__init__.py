"""Isolation forest, voting classifiers and the model registry."""
