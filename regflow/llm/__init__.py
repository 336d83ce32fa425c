"""Jobs for language-model training data: archives, filters, near copies, mixing, packing, vector search."""
