"""Corpus preparation for language-model training: filtering, de-duplication, mixing, sharding and packing."""
