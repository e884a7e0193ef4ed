"""Training, scoring and explainability for the logistic and boosted-tree default models."""
