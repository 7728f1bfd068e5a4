"""Connected components of links between numbered documents or vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gearshift.operators import components
from gearshift.operators.components import written

__all__ = ["connected_components", "written"]


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Columns ``id`` and ``component`` (smallest reachable id) of every linked id, as long integers."""
    return components.connected_components(links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b")))
