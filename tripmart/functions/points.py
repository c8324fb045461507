"""WKT point parsing.

A valid text is ``POINT``, optional white space, ``(``, two numbers separated
by white space, ``)``, in any letter case and with white space around it. The
numbers keep the digits as written, because the trip fingerprint hashes them:
``1.5`` and ``1.50`` are different trips. ``POINT Z``, ``LINESTRING``,
``POINT EMPTY`` and ``POINT (. .)`` do not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: sign, digits with an optional point, or a point and
# digits, then an optional exponent.
NUMBER_PATTERN = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"

POINT_PATTERN = r"(?i)^\s*POINT\s*\(\s*(" + NUMBER_PATTERN + r")\s+(" + NUMBER_PATTERN + r")\s*\)\s*$"


def point_text_parts(c: Column) -> tuple[Column, Column]:
    """The x and y number texts of a point, or NULL for a text that is not a plain point.

    One ``rlike`` decides validity and one ``regexp_replace`` rewrites a valid
    text to 'x y', which is then split without another regular expression.
    """
    valid = c.rlike(POINT_PATTERN)
    pair = F.regexp_replace(c, POINT_PATTERN, "$1 $2")
    return (
        F.when(valid, F.substring_index(pair, " ", 1)),
        F.when(valid, F.substring_index(pair, " ", -1)),
    )


def number_value(text: Column) -> Column:
    """The double value of a number text (``2.5e-3`` is 0.0025)."""
    return text.try_cast("double")


def grid_cell(value: Column, cell: float) -> Column:
    """Index of the grid cell holding a coordinate: the largest integer not above value / cell."""
    return F.floor(value / F.lit(float(cell))).cast("long")
