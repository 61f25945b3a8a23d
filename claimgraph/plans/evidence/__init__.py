"""Supporting evidence for statements and edges: papers, sources, scores and study details."""
