"""Skew-tolerant joins, ordering and reshaping that stay parallel in the presence of hot keys."""
