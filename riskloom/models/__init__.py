"""Gradient-boosted trees: persistence, scoring, explainability, training and validation."""
