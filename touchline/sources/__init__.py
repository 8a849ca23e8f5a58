"""Raw table readers and the warehouse layout."""
