"""Machine learning models trained on postings: forecasting, segmentation and risk scoring."""
