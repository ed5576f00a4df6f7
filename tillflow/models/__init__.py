"""Forecasting, scoring and segmentation models trained on the ledger and the archive."""
