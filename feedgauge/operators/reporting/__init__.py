"""Audience, engagement, retention and behaviour metrics for the daily report and dashboards."""
