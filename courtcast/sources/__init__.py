"""Read inputs, write outputs and persist intermediate results on shared storage."""
