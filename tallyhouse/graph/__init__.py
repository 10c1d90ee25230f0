"""Graph analyses of transitive dependencies and shared ownership."""
