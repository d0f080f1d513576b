"""Estimation, forecasting and segmentation models trained on the cleansed tables."""
