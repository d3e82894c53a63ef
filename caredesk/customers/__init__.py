"""Customer history and identity resolution."""
