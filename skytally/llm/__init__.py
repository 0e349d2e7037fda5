"""Training-data operators: deduplication, classification, extraction, tokens, packing, search and sharding."""
