"""Build connected components from groups of candidate duplicates without comparing all pairs in a large component.

``members`` tables map each ``doc_id`` to a ``node``, a bucket whose documents are candidates for comparison.
``labels`` tables hold the ``component_id`` of every document linked to a smaller id. Group statistics are always
aggregated, materialized and joined back instead of using a window, so Spark can split a node or component of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.frames import materialize, staged


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the maximum row per ``doc_id``, comparing the other columns in order. Rows with null ids are dropped."""
    value_cols = [name for name in df.columns if name != "doc_id"]
    max_rows = (
        df.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.struct(*value_cols)).alias("row"))
    )
    return max_rows.select("doc_id", "row.*")


def select_representatives(df: DataFrame) -> DataFrame:
    """Return the row with the smallest ``doc_id`` for each non-null ``digest``."""
    value_cols = [name for name in df.columns if name not in ("doc_id", "digest")]
    min_rows = (
        df.filter("digest is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", *value_cols)).alias("row"))
    )
    return materialize(min_rows.select("digest", "row.*"), "representatives")


def filter_shared_nodes(members: DataFrame) -> DataFrame:
    """Keep the members of nodes with more than one document and add ``node_size``."""
    sizes = materialize(
        members.groupBy("node")
        .agg(F.count("*").alias("node_size"))
        .filter("node_size > 1"),
        "node-sizes",
    )
    return materialize(members.join(sizes, "node"), "shared-nodes")


def find_leader_pairs(members: DataFrame, min_shared: int) -> DataFrame:
    """Pair each document (``left``) with at most one leader (``right``), the most frequent among its nodes.

    A node's leader is its most central member, the one with the largest total node size. In a cluster of near
    duplicates that is the original document, so these few pairs connect most of the cluster.
    """
    centrality = members.groupBy("doc_id").agg(F.sum("node_size").alias("centrality"))
    scored = members.join(centrality, "doc_id")
    leaders = scored.groupBy("node").agg(
        F.min_by("doc_id", F.struct(-F.col("centrality"), "doc_id")).alias("right")
    )
    followers = members.join(materialize(leaders, "leaders"), "node").filter(
        "doc_id != right"
    )
    pair_counts = followers.groupBy("doc_id", "right").count()
    top_leader = F.min_by("right", F.struct(-F.col("count"), "right")).alias("right")
    return (
        pair_counts.filter(F.col("count") >= min_shared)
        .groupBy(F.col("doc_id").alias("left"))
        .agg(top_leader)
    )


@staged
def contested(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of nodes that span multiple components, the only nodes where a new edge can merge any.

    Adds each member's component ``label``, ``is_outsider`` (true outside the node's largest component) and the node's
    ``n_outsiders``. Every unresolved pair includes at least one outsider.
    """
    labelled = materialize(
        relabel(members.withColumn("label", F.col("doc_id")), labels, "label"),
        "labelled-members",
    )
    node_stats = (
        labelled.groupBy("node", "label")
        .count()
        .groupBy("node")
        .agg(
            F.max_by("label", F.struct("count", "label")).alias("largest"),
            (F.sum("count") - F.max("count")).alias("n_outsiders"),
        )
    )
    joined = labelled.join(
        materialize(node_stats.filter("n_outsiders > 0"), "contested-nodes"), "node"
    )
    return joined.withColumn("is_outsider", F.expr("label != largest")).drop("largest")


def partition_into_cells(members: DataFrame, block_rows: int) -> DataFrame:
    """Partition :func:`contested` nodes into cells of bounded size, one per (outsider block, member block) pair.

    ``cell`` replaces the node columns. Each outsider (``is_probe``) is paired with each member (``is_target``) of its
    node in exactly one cell.
    """

    def assign_blocks(count_col: str) -> tuple[Column, Column]:
        n_blocks = F.ceil(F.col(count_col) / block_rows)
        return F.pmod(F.xxhash64("doc_id"), n_blocks), F.sequence(
            F.lit(0).cast("long"), n_blocks - 1
        )

    (probe_block, probe_blocks), (target_block, target_blocks) = assign_blocks(
        "n_outsiders"
    ), assign_blocks("node_size")
    target_cells = F.transform(probe_blocks, lambda block: F.array(block, target_block))
    probe_cells = F.transform(
        F.array_remove(target_blocks, target_block),
        lambda block: F.array(probe_block, block),
    )
    cells = F.when(F.col("is_outsider"), F.concat(target_cells, probe_cells)).otherwise(
        target_cells
    )
    return members.withColumn("place", F.explode(cells)).select(
        F.xxhash64("node", "place").alias("cell"),
        *members.drop("node", "node_size", "n_outsiders").columns,
        (F.col("is_outsider") & (F.col("place")[0] == probe_block)).alias("is_probe"),
        (F.col("place")[1] == target_block).alias("is_target"),
    )


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the ids in ``columns`` with their component ids."""
    for column in columns:
        lookup = labels.select(
            F.col("doc_id").alias(column), F.col("component_id").alias("_component")
        )
        joined = df.join(lookup, column, "left")
        df = joined.withColumn(column, F.coalesce("_component", column)).select(
            df.columns
        )
    return df


def connected_components(
    edges: DataFrame, prior_labels: DataFrame | None = None
) -> DataFrame:
    """Compute component labels for ``edges`` (``left``, ``right``), extending the ``prior_labels`` of earlier edges.

    Each round hooks every vertex to its smallest neighbour and contracts the resulting trees. Any two rounds at
    least halve the number of vertices that still have edges.
    """
    labels = (
        edges.selectExpr("left as doc_id", "right as component_id").limit(0)
        if prior_labels is None
        else prior_labels
    )
    roots = labels
    while True:
        contracted = relabel(edges, roots, "left", "right").filter("left != right")
        oriented = contracted.selectExpr(
            "greatest(left, right) as left", "least(left, right) as right"
        )
        edges = materialize(oriented.distinct(), "links")
        if edges.isEmpty():
            return labels
        roots = _resolve_roots(
            edges.groupBy(F.col("left").alias("doc_id")).agg(
                F.min("right").alias("component_id")
            )
        )
        labels = materialize(
            relabel(labels, roots, "component_id").unionByName(roots), "labels"
        )


def with_components(
    df: DataFrame, representatives: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add the ``component_id`` of the representative for each row's ``digest``, falling back to its ``doc_id``."""
    lookup = representatives.select("digest", F.col("doc_id").alias("component_id"))
    joined = df.join(relabel(lookup, labels, "component_id"), "digest", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _resolve_roots(forest: DataFrame) -> DataFrame:
    """Map every vertex of a forest to its root by pointer jumping, which halves the remaining depth in each step."""
    forest = materialize(forest, "forest")
    while True:
        compressed = materialize(
            relabel(
                forest.withColumn("parent", F.col("component_id")),
                forest,
                "component_id",
            ),
            "forest",
        )
        if compressed.filter("parent != component_id").isEmpty():
            return forest
        forest = compressed.drop("parent")
