"""Spark ML estimators for the treatment effect model and its base learners."""
