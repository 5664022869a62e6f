"""Scheduler entry points that read inputs, run operators and write the results.

Every job is idempotent and takes the date or time to process as a parameter.
"""
