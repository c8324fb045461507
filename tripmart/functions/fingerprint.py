"""MD5 fingerprints and business keys.

A trip's identity is the MD5 of its fourteen processed columns concatenated
with no separator, NULL parts skipped, integers unpadded. With no separator
``("ab", "c")`` hashes like ``("a", "bc")``; that is kept for trips so that
keys stay compatible with earlier loads, and the general operator takes a
separator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(cols: Sequence[Column], sep: str = "") -> Column:
    """Lower-case hex MD5 of the columns as text, joined by ``sep``; NULLs are skipped."""
    return F.md5(F.concat_ws(sep, *[c.cast("string") for c in cols]))


def trip_md5(
    region: Column,
    origin_x: Column,
    origin_y: Column,
    destination_x: Column,
    destination_y: Column,
    datetime: Column,
    datasource: Column,
    date_text: Column,
    year: Column,
    month: Column,
    day: Column,
    hour: Column,
) -> Column:
    """The trip fingerprint over region, both 'x y' pairs, datetime, datasource,
    date text, year, month, day, hour and the four number texts."""
    return row_fingerprint(
        [
            region,
            F.concat(origin_x, F.lit(" "), origin_y),
            F.concat(destination_x, F.lit(" "), destination_y),
            datetime,
            datasource,
            date_text,
            year,
            month,
            day,
            hour,
            origin_x,
            origin_y,
            destination_x,
            destination_y,
        ]
    )


def business_key(md5: Column) -> Column:
    """The 32 hex digits of an MD5 in 8-4-4-4-12 groups, as a UUID text."""
    return F.concat_ws(
        "-",
        F.substring(md5, 1, 8),
        F.substring(md5, 9, 4),
        F.substring(md5, 13, 4),
        F.substring(md5, 17, 4),
        F.substring(md5, 21, 12),
    )

