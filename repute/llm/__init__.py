"""Preparation of training text: cleaning, deduplication, mixing, sharding and token output."""
