"""A salted many-to-many join that balances both input and output rows across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import lookup_join, union_all
from stowline.session import get_shuffle_partitions

DEFAULT_TILE_SIZE = 1024


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_size: int = DEFAULT_TILE_SIZE,
    partitions: int | None = None,
) -> DataFrame:
    """Inner join on ``keys``, salting both sides to split skewed keys into tiles.

    Adaptive query execution sizes tasks by their input, so it misses keys where thousands of rows
    on each side produce millions of matches. Each side of such a key is hashed into bands of about
    ``tile_size`` rows, and each pair of bands is joined as a separate tile. Tiles are distributed
    over ``partitions``, which defaults to the session's shuffle partition count.
    """
    partitions = partitions or get_shuffle_partitions(left.sparkSession)
    sides = {"_left": left, "_right": right}
    tagged_keys = union_all(
        df.select(*keys, F.lit(1).alias(side)) for side, df in sides.items()
    )
    band_counts = [
        F.least(F.ceil(F.count(side) / tile_size), F.lit(partitions)).alias(
            f"{side}_bands"
        )
        for side in sides
    ]
    skewed_keys = (
        tagged_keys.groupBy(*keys)
        .agg(*band_counts)
        .filter("_left_bands * _right_bands > 1")
    )
    salted_keys = [*keys, *sides]

    def salt_side(side: str, other_side: str) -> DataFrame:
        columns = sides[side].columns
        df = lookup_join(sides[side], skewed_keys, keys).fillna(
            1, ["_left_bands", "_right_bands"]
        )
        band = F.pmod(F.xxhash64(*columns), F.col(f"{side}_bands"))
        other_bands = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_bands") - 1))
        df = df.select(*columns, band.alias(side), other_bands.alias(other_side))
        return df.repartition(partitions, *salted_keys)

    return (
        salt_side("_left", "_right")
        .join(salt_side("_right", "_left"), salted_keys)
        .drop(*sides)
    )
