"""DataFrame-to-DataFrame operators; none of them writes or collects data."""
