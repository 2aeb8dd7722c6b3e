"""The default basket and the limits of small tables.

A stored ``basket_categories`` table takes precedence; the default seeds an
empty one.
"""

from __future__ import annotations

from decimal import Decimal

# The eight basket categories: (category_id, name, required quantity, unit, tier).
# Ids 1 to 5 form the basic basket, 6 to 8 the add-on.
DEFAULT_CATEGORIES = [
    (1, "Arroz", Decimal("5"), "kg", "base"),
    (2, "Feijão", Decimal("2"), "kg", "base"),
    (3, "Óleo de Soja", Decimal("0.9"), "L", "base"),
    (4, "Açúcar", Decimal("1"), "kg", "base"),
    (5, "Café", Decimal("0.5"), "kg", "base"),
    (6, "Macarrão", Decimal("1"), "kg", "extra"),
    (7, "Farinha", Decimal("0.5"), "kg", "extra"),
    (8, "Sal", Decimal("1"), "kg", "extra"),
]

# Earliest year reported when deflating basket totals.
DEFAULT_MIN_YEAR = 2016

# Largest configuration table (rules, blocked terms) inlined into expressions;
# larger tables go through a shuffled substring join instead.
MAX_INLINE_ROWS = 256

# Largest number of rows a small dimension (categories, year factors) may have
# to be broadcast.
MAX_BROADCAST_ROWS = 100_000
