"""Test planning: spec parsing, parameter grid expansion and cluster sizing."""
