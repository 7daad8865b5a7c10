"""The trip price model: training data, fitting, scoring and evaluation."""
