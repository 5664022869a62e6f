"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_`` function returns active queries. With an ``interval`` they run until stopped;
without one they process all available data and terminate. Both modes resume from a checkpoint.
"""
