"""Graph analytics on the payment network, beyond the two-hop neighbourhood used for features."""
