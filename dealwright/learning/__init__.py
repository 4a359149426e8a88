"""Machine learning jobs: scoring, forecasting, segmentation and duplicate detection."""
