"""Machine learning jobs: recommendation, classification, forecasting and segmentation."""
