"""Source table readers, lake table storage, and record delivery to external systems."""
