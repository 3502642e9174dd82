"""DataFrame-to-DataFrame operators of the model layers."""
