"""Explore and preprocess labelled numeric features. NaN and infinity are treated as missing."""
