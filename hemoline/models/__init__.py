"""Forecasting, segmentation and estimation models, each with goodness-of-fit metrics."""
