"""Fraud and misuse signals: amount outliers, suspicious sequences and graph-based risk."""
