"""Whole loads built from the operators."""
