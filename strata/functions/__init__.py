"""Column-level functions: cleaners, signal kernels and message codecs."""
