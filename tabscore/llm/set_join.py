"""Exact Jaccard similarity self-join, using the size-aware method of Deng, Tao and Li (2018).

With elements sorted by ascending frequency, two similar sets share at least two prefix elements.
Small sets generate candidates by enumerating the two-element subsets of their prefixes. Large sets
scan the posting lists of their prefix elements and count hits. The size boundary between the two
is chosen to minimize the estimated cost.

Only connected components are needed, so a large group of near duplicates does not have to be
expanded into all its pairs. The members of each long posting list are first compared with its most
central set (the leader); the join then skips only pairs that this step has already connected.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    min_by,
    mode,
    xxhash64,
)

from tabscore.llm.components import connected_components, roots
from tabscore.llm.documents import stage_and_cleanup_shuffle

_SIZE_CLASSES_PER_DOUBLING = 4


@dataclass(frozen=True)
class SetJoinConfig:
    """Join settings. Two sets match if their intersection is at least ``percent`` of their union.

    Sets with at least ``boundary`` elements are treated as large; by default the boundary is chosen
    by estimated cost. Posting lists with more than ``long_list`` sets are treated as long. These
    two settings affect performance only, not the result.
    """

    percent: int = 75
    boundary: int | None = None
    long_list: int = 8

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity is a percentage above 0")

    def enough(self, overlap: str, size: str, other_size: str) -> str:
        """Return SQL testing whether ``overlap`` meets the threshold for sets of these sizes."""
        return f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({size} + {other_size})"


def _rank_elements(sets: DataFrame, join: SetJoinConfig) -> DataFrame:
    """Return the sets that could match, each with its shared elements sorted rarest first.

    ``centrality`` is the mean document frequency of a set's elements, counting unshared ones as 0.
    """
    members = sets.select("doc_id", "size", explode("elements").alias("element"))
    frequencies = stage_and_cleanup_shuffle(
        members.groupBy("element").count().where("count > 1")
    )
    return stage_and_cleanup_shuffle(
        members.join(frequencies, "element")
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(
            expr("sort_array(collect_list(struct(count, element))).element AS shared"),
            expr("sum(count) / size AS centrality"),
        )
        .where(f"100L * size(shared) >= {join.percent}L * size")
    )


def _build_postings(ranked: DataFrame, join: SetJoinConfig) -> DataFrame:
    """Explode each set's prefix into one posting per element.

    ``reach`` is an upper bound on a pair's overlap if this element is one of the first two they
    share. A sentinel is appended to every set so that pairs matching on one element still share two.
    """
    min_overlap_sql = f"({join.percent} * size + 99) DIV 100"
    prefix_sql = (
        f"slice(array_append(shared, 0L), 1, int(size(shared) - {min_overlap_sql} + 2))"
    )
    return (
        ranked.withColumns({"n_shared": F.size("shared"), "prefix": expr(prefix_sql)})
        .selectExpr(
            "* EXCEPT (shared, prefix)", "posexplode(prefix) AS (place, element)"
        )
        .selectExpr(
            "* EXCEPT (n_shared)", "least(n_shared, n_shared - place + 1) AS reach"
        )
    )


def _verified(pairs: DataFrame, ranked: DataFrame, join: SetJoinConfig) -> DataFrame:
    """Return the (``doc_id``, ``other_id``) pairs that meet the similarity threshold."""
    sets = ranked.select("doc_id", "size", "shared")
    return (
        pairs.join(sets.toDF("other_id", "other_size", "other_shared"), "other_id")
        .join(sets, "doc_id")
        .where(
            join.enough(
                "size(array_intersect(shared, other_shared))", "size", "other_size"
            )
        )
        .select(pairs.columns)
    )


def _group_long_posting_lists(
    ranked: DataFrame, join: SetJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Cluster sets around the leaders of long posting lists.

    Returns the groups and the postings, with ``inside`` set where a set belongs to the same group
    as the list's leader.
    """
    postings = _build_postings(ranked, join)
    leaders = stage_and_cleanup_shuffle(
        postings.groupBy("element")
        .agg(
            expr("max(struct(centrality, doc_id)).doc_id AS leader"),
            count("*").alias("n"),
        )
        .where(col("n") > join.long_list)
    )
    postings = stage_and_cleanup_shuffle(
        postings.drop("centrality").join(leaders, "element", "left")
    )
    # Compare each set with the leader of its longest list and with its most frequent leader.
    longest_list_leader = expr("max(struct(n, leader)).leader")
    candidate_leaders = array_distinct(
        array(longest_list_leader, mode("leader", deterministic=True))
    )
    followers = (
        postings.where("leader != doc_id")
        .groupBy("doc_id")
        .agg(candidate_leaders.alias("choices"))
    )
    pairs = followers.selectExpr("doc_id", "posexplode(choices) AS (choice, other_id)")
    # A leader is more central than its followers, so keeping one edge per follower gives a forest.
    edges = (
        _verified(pairs, ranked, join)
        .groupBy("doc_id")
        .agg(min_by("other_id", "choice"))
    )
    groups = roots(edges)

    long_postings = (
        postings.where("leader IS NOT NULL")
        .join(groups.toDF("leader", "leader_group"), "leader", "left")
        .join(groups, "doc_id", "left")
        .withColumn(
            "inside", expr("nvl(component_id, doc_id) = nvl(leader_group, leader)")
        )
    )
    short_postings = postings.where("leader IS NULL").withColumn("inside", lit(False))
    flagged_postings = short_postings.unionByName(
        long_postings.select(short_postings.columns)
    )
    return groups, stage_and_cleanup_shuffle(flagged_postings.drop("leader", "n"))


def _find_unresolved_prefixes(postings: DataFrame, join: SetJoinConfig) -> DataFrame:
    """Return the prefix elements whose posting lists may yield new edges, and their scan cost.

    A set in the leader's group only needs comparing with sets outside that group; any other set
    must be compared with the whole list.
    """
    is_indexed_sql = join.enough("reach", "size", "size")
    max_partner_size_sql = f"({100 + join.percent}L * reach) DIV {join.percent} - size"

    def build_stats_sql(condition: str) -> str:
        return f"""struct(
            count_if({condition} AND {is_indexed_sql}) AS n_indexed,
            min(size) FILTER (WHERE {condition}) AS smallest,
            max({max_partner_size_sql}) FILTER (WHERE {condition}) AS largest_partner)"""

    list_stats = stage_and_cleanup_shuffle(
        postings.groupBy("element")
        .agg(
            count("*").alias("n"),
            expr(f"{build_stats_sql('true')} AS everyone"),
            expr(f"{build_stats_sql('NOT inside')} AS outside"),
        )
        .where("n > 1 AND everyone.n_indexed > 0 AND outside.smallest IS NOT NULL")
    )
    return stage_and_cleanup_shuffle(
        postings.join(list_stats, "element")
        .withColumn("others", expr("if(inside, outside, everyone)"))
        .where(
            f"size <= others.largest_partner AND others.smallest <= {max_partner_size_sql}"
        )
        .groupBy("doc_id", "size")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, element, reach, inside))) AS prefix"
            ),
            expr("sum(1D + others.n_indexed) AS scan_cost"),
        )
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the boundary between small and large sets that minimizes total estimated cost."""
    size_classes = sorted(
        prefixes.groupBy(floor(_SIZE_CLASSES_PER_DOUBLING * log2("size")))
        .agg(
            F.max("size"),
            expr("sum(0.5D * size(prefix) * (size(prefix) - 1) - scan_cost)"),
        )
        .collect()
    )
    extra_costs = accumulate(
        (extra_cost for _, _, extra_cost in size_classes), initial=0
    )
    return min(
        zip(extra_costs, [0, *(max_size + 1 for _, max_size, _ in size_classes)])
    )[1]


def _generate_candidate_pairs(prefixes: DataFrame, join: SetJoinConfig) -> DataFrame:
    """Return pairs that share two prefix elements. The larger set probes; the smaller is indexed."""
    boundary = (
        choose_size_boundary(prefixes) if join.boundary is None else join.boundary
    )
    boundary = max(boundary, 100 // join.percent + 1)
    subset_signatures = (
        prefixes.where(col("size") < boundary)
        .selectExpr(
            "doc_id", "size", "prefix", "posexplode(prefix) AS (n_before, later)"
        )
        .selectExpr(
            "doc_id", "size", "later", "explode(slice(prefix, 1, n_before)) AS earlier"
        )
        .withColumn("signature", xxhash64("earlier.element", "later.element"))
        .selectExpr(
            "signature", "doc_id", "size", "later.reach", "earlier.inside", "2 AS hits"
        )
    )
    element_signatures = prefixes.selectExpr(
        "doc_id", "size", "inline(prefix)"
    ).selectExpr(
        "element AS signature", "doc_id", "size", "reach", "inside", "1 AS hits"
    )
    probes = subset_signatures.unionByName(
        element_signatures.where(col("size") >= boundary)
    )
    # ``inside`` is part of the join key, so probes in a leader's group only match sets outside it.
    index = (
        subset_signatures.unionByName(
            element_signatures.where(100 * col("size") >= join.percent * boundary)
        )
        .where(join.enough("reach", "size", "size"))
        .selectExpr(
            "signature",
            "doc_id AS other_id",
            "size AS other_size",
            "reach AS other_reach",
            "explode(if(inside, array(false), array(false, true))) AS inside",
        )
    )
    return (
        probes.join(index, ["signature", "inside"])
        .where("other_size < size OR other_size = size AND other_id < doc_id")
        .where(join.enough("least(reach, other_reach)", "size", "other_size"))
        .groupBy("doc_id", "other_id")
        .agg(F.sum("hits").alias("hits"))
        .where("hits >= 2")
        .drop("hits")
    )


def find_similar_groups(
    sets: DataFrame, join: SetJoinConfig = SetJoinConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for all matched sets but the first of each component.

    ``sets`` must have a unique ``doc_id``, the set's ``size`` and its distinct 64-bit ``elements``.
    """
    ranked = _rank_elements(sets, join)
    groups, postings = _group_long_posting_lists(ranked, join)
    edges = _verified(
        _generate_candidate_pairs(_find_unresolved_prefixes(postings, join), join),
        ranked,
        join,
    )
    return connected_components(edges.union(groups))
