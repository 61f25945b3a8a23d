"""Name and id conflict detection, entity resolution and graph store integrity checks."""
