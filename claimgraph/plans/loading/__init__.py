"""Load dumps and submitted triplets into the graph store, and compare a release against it."""
