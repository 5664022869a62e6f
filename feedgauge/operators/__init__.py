"""DataFrame transformations that neither read the clock nor write to warehouse tables."""
