"""Order rows along a space-filling curve, so that searches by point read little.

Places near each other mostly lie near each other on the curve. In a file sorted along it,
each row group covers a small area, and a search skips all groups outside its bounding
box by their statistics. Rows are dealt out to tasks of bounded size first, so that none
has to sort a large part of a long table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parquet settings for tables laid out along the curve: small groups skip more.
ROW_GROUPS = {"parquet.block.size": str(8 << 20)}
#: Steps that spread the bits of a 16-bit number to every other place.
_SPREAD = ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555))


def curve_position(lat: Column, lng: Column, around: tuple[float, float, float]) -> Column:
    """Position on a Z-order curve over a square of ``around``: least latitude, least
    longitude, and side in degrees. Points outside count as on its edge."""
    south, west, side = around

    def bits(value: Column, least: float) -> Column:
        x = F.greatest(F.lit(0.0), F.least(F.lit(65535.0), (value - least) / side * 65536)).cast("long")
        for shift, mask in _SPREAD:
            x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
        return x
    return bits(lng, west).bitwiseOR(F.shiftleft(bits(lat, south), 1))


def along_curve(df: DataFrame, places: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """``df`` in partitions of bounded size, each sorted along the curve. The square is where
    nearly all ``places`` lie, so a few wrong coordinates don't stretch it. Rows without
    coordinates come last."""
    found = places.agg(*[F.percentile_approx(c, [0.01, 0.99]) for c in (lat, lng)]).first()
    if None in found:
        return df
    (south, north), (west, east) = found
    side = max(north - south, east - west, 1e-6) * 1.1
    place = curve_position(F.col(lat), F.col(lng), (south - side / 20, west - side / 20, side))
    # Adaptive execution splits places with very many rows over several tasks.
    return df.withColumn("place", place).hint("rebalance", "place").sortWithinPartitions(F.col("place").asc_nulls_last()).drop("place")
