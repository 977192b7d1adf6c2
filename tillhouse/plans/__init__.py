"""The bronze, silver and gold layers, and the loads that populate them."""
