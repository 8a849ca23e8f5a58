"""Domain-neutral DataFrame -> DataFrame operators."""
