"""Experiments on click-through rate: units, metrics, resampling, effects and validity checks."""
