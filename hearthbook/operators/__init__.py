"""DataFrame transformations. They write only temporary data."""
