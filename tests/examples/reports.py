"""Example data for the gold-layer reports and the price model."""

from __future__ import annotations

import math

# Each outlier is four times as far above the baseline as the previous one, so each iteration can drop only the highest.
_USUAL_PRICE = 1_000_000
_CLIMBING_PRICES = [
    *[_USUAL_PRICE] * 24,
    *(_USUAL_PRICE + 4**step for step in range(11)),
]
_SMALLEST_STEP = math.log1p(1 / _USUAL_PRICE)
