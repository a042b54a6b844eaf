"""DataFrame-to-DataFrame operators of the flight-operations domain."""
