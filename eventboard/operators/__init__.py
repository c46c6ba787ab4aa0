"""DataFrame-to-DataFrame operators; none collects rows or starts a query."""
