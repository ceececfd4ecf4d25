"""DataFrame-to-DataFrame operators over sounding tables."""
