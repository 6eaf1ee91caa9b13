"""Graph algorithms on the tag co-occurrence network."""
