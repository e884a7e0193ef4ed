"""Credit-risk feature engineering, model training and scoring on Apache Spark."""

__version__ = "0.1.0"
