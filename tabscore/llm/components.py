"""Connected components of an edge list, computed with DataFrame joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, least, nvl

from tabscore.llm.documents import stage_and_cleanup_shuffle


def _follow_pointers(df: DataFrame, id_col: str, parents: DataFrame) -> DataFrame:
    """Replace each id in ``id_col`` with its parent, if any, and flag those rows as ``moved``."""
    return (
        df.join(
            parents.select("doc_id", "component_id").toDF(id_col, "target"),
            id_col,
            "left",
        )
        .withColumns({id_col: nvl("target", id_col), "moved": isnotnull("target")})
        .drop("target")
    )


def roots(parents: DataFrame) -> DataFrame:
    """Map each child ``doc_id`` in a forest of (child, parent) rows to its root ``component_id``.

    Uses pointer jumping, which doubles the distance covered by each pointer per iteration.
    """
    parents = stage_and_cleanup_shuffle(parents.toDF("doc_id", "component_id"))
    while True:
        parents = stage_and_cleanup_shuffle(
            _follow_pointers(parents, "component_id", parents)
        )
        if parents.where("moved").isEmpty():
            return parents.select("doc_id", "component_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for all vertices but the smallest in each component.

    Each vertex points to its smallest neighbour with a lower id, and the resulting trees are
    contracted into their roots. This at least halves the number of vertices with edges every two
    iterations. Edges are only aggregated with ``min``, so no task collects an adjacency list.
    """
    edges = stage_and_cleanup_shuffle(edges.toDF("a", "b").where("a != b"))
    components = None
    while True:
        root_map = roots(edges.groupBy(greatest("a", "b")).agg(F.min(least("a", "b"))))
        if components is None:
            components = root_map
        else:
            components = (
                _follow_pointers(components, "component_id", root_map)
                .select(root_map.columns)
                .union(root_map)
            )
        contracted_edges = _follow_pointers(
            _follow_pointers(edges, "a", root_map), "b", root_map
        ).where("a != b")
        edges = stage_and_cleanup_shuffle(contracted_edges.select("a", "b"))
        if edges.isEmpty():
            return components
