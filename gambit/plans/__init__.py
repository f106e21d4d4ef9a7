"""Jobs and store-level queries composed from the operators."""
