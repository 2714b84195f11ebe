"""Model release artifacts. Their size depends on the model, not on the data being scored."""
