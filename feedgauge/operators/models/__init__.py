"""Model fitting. Data stays on the executors; only parameters are collected to the driver."""
