"""The five standard reports built from the raw exports, and their intermediate tables."""
