"""Corpus preparation for language-model training: deduplication, quality,
licences, tokens, packing, sharding and vector search as Spark jobs."""
