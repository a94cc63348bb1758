"""MLlib models for prediction, customer segmentation and record matching."""
