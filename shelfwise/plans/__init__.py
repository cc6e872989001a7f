"""Analytic reports and end-to-end warehouse jobs."""
