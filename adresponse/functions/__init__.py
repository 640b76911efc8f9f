"""Column expressions (encoders, interest flags, keyed draws) and scalar statistics."""
