"""Training-data operators: tokenising, packing, de-duplication, filtering and search over text tables."""
