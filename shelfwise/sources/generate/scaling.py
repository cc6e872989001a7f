"""Row counts from one scale factor.

Published anchor counts per table at scale factors 1, 10, 100 and 1000
(values of the public decision-support benchmark's sizing), in that order.
Between anchors a count interpolates linearly; above 1000 it grows with the
square root of the scale; below 1 the four tables marked shrinking scale
down linearly to a floor of 36 rows, and the others keep their size at 1.
"""

from __future__ import annotations

import math
from fractions import Fraction

# Rows at scale factor 1, 10, 100, 1000.
ANCHORS = {
    "customer": (100_000, 500_000, 2_000_000, 12_000_000),
    "customer_address": (50_000, 250_000, 1_000_000, 6_000_000),
    "item": (18_000, 102_000, 204_000, 300_000),
    "catalog_page": (11_718, 12_000, 20_400, 30_000),
    "promotion": (300, 500, 1_000, 1_500),
    "web_page": (60, 200, 2_040, 3_000),
    "reason": (35, 45, 55, 65),
    "web_site": (30, 42, 24, 54),
    "store": (12, 102, 402, 1_002),
    "call_center": (6, 24, 30, 42),
    "warehouse": (5, 10, 15, 20),
}

# Tables whose size never changes with scale.
FIXED = {
    "customer_demographics": 1_920_800,
    "date_dim": 73_049,
    "time_dim": 86_400,
    "household_demographics": 7_200,
    "income_band": 20,
    "ship_mode": 20,
}

SHRINKING = ("customer", "customer_address", "item", "catalog_page")
MULTIPLE_OF_SIX = ("store", "call_center", "web_site", "web_page", "item")
MIN_ROWS = 36

# Tickets or orders per unit of scale, and the lines each holds.
ORDERS_PER_UNIT = {"store_sales": 240_000, "catalog_sales": 160_000, "web_sales": 60_000}
LINES_PER_ORDER = {"store_sales": (8, 16), "catalog_sales": (4, 14), "web_sales": (8, 16)}
INVENTORY_WEEKS = 261


def dimension_rows(name: str, sf: float) -> int:
    """Rows a dimension has at scale ``sf``."""
    if sf <= 0:
        raise ValueError("scale factor must be positive")
    if name in FIXED:
        return FIXED[name]
    a = ANCHORS[name]
    sf = Fraction(str(sf))  # binary fractions would add a row at some scales
    if sf <= 1:
        n = max(MIN_ROWS, math.ceil(a[0] * sf)) if name in SHRINKING else a[0]
    elif sf <= 1000:
        points = (1, 10, 100, 1000)
        for (x0, y0), (x1, y1) in zip(zip(points, a), zip(points[1:], a[1:])):
            if sf <= x1:
                n = y0 + (y1 - y0) * (sf - x0) / (x1 - x0)
                break
    else:
        n = a[3] * math.sqrt(sf / 1000)
    n = math.ceil(n)
    if name in MULTIPLE_OF_SIX:
        n = math.ceil(n / 6) * 6
    return int(n)


def order_count(fact: str, sf: float) -> int:
    """Tickets (store) or orders (catalog, web) at scale ``sf``."""
    return max(1, int(round(ORDERS_PER_UNIT[fact] * sf)))


def inventory_rows(sf: float) -> int:
    return INVENTORY_WEEKS * (dimension_rows("item", sf) // 2) * dimension_rows("warehouse", sf)


def default_partitions(rows: int, rows_per_task: int = 2_000_000, minimum: int = 10) -> int:
    """Tasks for generating ``rows`` rows: at least ``minimum``, about 2M rows each."""
    return max(minimum, -(-rows // rows_per_task))


def scale_label(sf: float) -> str:
    """Name fragment for a scale: '001GB' below 1000, else thousands rounded
    down plus 'TB' ('001TB' for 1000 to 1999); fractions as '0p01GB'."""
    if sf >= 1000:
        return f"{int(sf // 1000):03d}TB"
    if float(sf).is_integer():
        return f"{int(sf):03d}GB"
    return f"{sf:g}".replace(".", "p") + "GB"
