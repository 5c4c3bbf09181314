"""Models for scoring, segmentation, forecasting and recommendations."""
