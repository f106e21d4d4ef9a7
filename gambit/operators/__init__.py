"""DataFrame-to-DataFrame operators over the player and match store."""
