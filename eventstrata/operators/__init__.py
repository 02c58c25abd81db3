"""DataFrame-to-DataFrame operators over the lake's tables."""
