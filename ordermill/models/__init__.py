"""Segmentation, prediction and recommendation models, each designed to be evaluated on held-out data."""
