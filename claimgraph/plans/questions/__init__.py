"""Question answering over the graph: lookups, contexts, prompts, responses and validation."""
