"""Scalar building blocks: ``Column -> Column`` functions made of built-in expressions."""
