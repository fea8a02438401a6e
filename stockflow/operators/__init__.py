"""DataFrame-to-DataFrame operators of the stock analysis, grouped by subject."""
