"""Tests for the corpus operators. All texts, people, numbers and secrets in them are synthetic."""
