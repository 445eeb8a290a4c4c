"""DataFrame-to-DataFrame operators. Stateless ones work on batch and streaming input alike."""
