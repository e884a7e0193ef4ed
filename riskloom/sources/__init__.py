"""Readers and writers for loan tables, CSV deliveries, requests and model artifacts."""
