"""Preparing text for training language models: filtering, scoring, near-duplicate removal, mixing and packing."""
