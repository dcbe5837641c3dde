"""Whole jobs: model builds, the quality suite, the gated refresh and snapshot history."""
