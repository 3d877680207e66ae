"""Models trained on warehouse data: fraud, churn, segmentation, forecasting and recommendations."""
