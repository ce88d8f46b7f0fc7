"""Storm classifiers: training, scoring, persistence and evaluation."""
