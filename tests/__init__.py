"""Test suite for claimgraph."""
