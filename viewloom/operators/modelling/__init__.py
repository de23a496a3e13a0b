"""User features and models for churn prediction and persona segmentation."""
