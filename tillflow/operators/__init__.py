"""DataFrame-to-DataFrame operators over order data, and their reference SQL."""
