"""Machine learning models for recommendations, forecasting, risk scoring and format imputation."""
