"""Training-data operators: extraction, filtering, de-duplication, mixing, packing."""
