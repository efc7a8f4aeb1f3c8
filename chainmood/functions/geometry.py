"""Distance functions for points stored as arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(point: Column | str, other: Column | str) -> Column:
    """Return the squared Euclidean distance between two points."""
    diffs = F.zip_with(point, other, lambda x, y: x - y)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def nearest_centre(point: Column | str, centres: Column | str) -> Column:
    """Return a struct of the nearest centre's squared `distance` and zero-based index (`number`).

    Ties go to the lowest index. Returns null if there are no centres or the point has a null
    coordinate.
    """

    def build_candidate(centre: Column, index: Column) -> Column:
        return F.struct(
            squared_distance(point, centre).alias("distance"), index.alias("number")
        )

    candidates = F.transform(centres, build_candidate)
    return F.array_min(
        F.filter(candidates, lambda candidate: candidate["distance"].isNotNull())
    )
