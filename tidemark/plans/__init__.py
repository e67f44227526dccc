"""The retail warehouse pipeline composed from the generic operators."""
