"""DataFrame-to-DataFrame steps of the trip model."""
