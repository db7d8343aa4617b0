"""Update reports incrementally as results arrive from a simulation's work units."""
