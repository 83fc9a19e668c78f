"""Corpus preparation: language, duplicates, packing, sharding, token files, archives, vectors."""
