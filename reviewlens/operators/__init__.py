"""Operators: lazy DataFrame-to-DataFrame transformations over review tables."""
