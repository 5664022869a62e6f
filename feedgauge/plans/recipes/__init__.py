"""Short example queries over the event logs, to run as is or use as templates.

Each demonstrates one operation used by the jobs: a filter, join, aggregation or window function.
"""
