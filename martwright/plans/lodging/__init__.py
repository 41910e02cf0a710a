"""The lodging graph: hosts, listings, amenities, neighborhoods, users and their reviews."""
