"""Diagnosis and patient analytics built on the Silver tables."""
