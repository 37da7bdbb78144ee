"""Entity resolution: identify customer records that refer to the same person."""
