"""Models trained on order history: forecasting, recommendations, segmentation and classification."""
