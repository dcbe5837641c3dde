"""Inputs and outputs: raw snapshots, CSV deliveries and published table versions."""
