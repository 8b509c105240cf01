"""Generic, domain-independent DataFrame operators."""
