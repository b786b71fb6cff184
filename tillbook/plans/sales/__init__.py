"""Cleaning, reports, forecasts and audits of retail sales and their targets."""
