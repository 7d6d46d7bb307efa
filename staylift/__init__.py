"""Uplift modeling on Spark: identify members whose churn can be prevented by outreach."""
