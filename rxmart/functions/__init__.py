"""Column expressions: parsing, prices, labels and ratios."""

from rxmart.functions.columns import *
