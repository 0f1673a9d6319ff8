"""Graph analytics on the network of trips between zones."""
