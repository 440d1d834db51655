"""Prediction, imputation, clustering and scoring models for filings and trades."""
