"""Sampling, weighting, segmentation and prediction on the questionnaire."""
