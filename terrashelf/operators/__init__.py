"""General-purpose DataFrame operators designed to stay balanced under heavy key skew."""
