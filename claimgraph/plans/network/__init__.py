"""Graph analytics: node profiles, rankings, similarity, connected components and communities."""
