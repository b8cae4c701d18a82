"""The k-nearest-neighbour join. :mod:`.search` is its entry point."""
