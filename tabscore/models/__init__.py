"""Classifiers: training, tuning, saving and scoring."""
