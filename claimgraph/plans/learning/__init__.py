"""Models trained on the dumps, the graph and the questions."""
