"""Credit features derived from client profiles, payments and previous applications."""
