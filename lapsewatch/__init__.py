"""Learner engagement and churn analytics for online courses, on Apache Spark."""

__version__ = "0.1.0"
