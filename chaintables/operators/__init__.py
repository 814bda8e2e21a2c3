"""DataFrame -> DataFrame transformations of landed chain data."""
