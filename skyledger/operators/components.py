"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import skew_aware_join
from skyledger.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node``. ``edges`` must list each (``a``, ``b``) pair in both directions.

    Each iteration points every node at the lowest-hash node among itself and its neighbours, then applies
    one step of pointer jumping. This removes a constant fraction of the nodes on average, so even a long
    chain needs only a logarithmic number of iterations, each on a smaller graph. High-degree nodes can
    account for a large share of the edges and labels, so every join salts these hot keys.
    """
    edges = edges.where(F.col("a") != F.col("b"))
    contractions = []
    for seed in count():
        contractions.append(materialize(_compute_contraction_labels(edges, seed)))
        edges = materialize(
            _relabel_nodes(edges, contractions[-1], "a", "b")
            .where(F.col("a") != F.col("b"))
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = materialize(_relabel_nodes(contraction, labels, "component"))
    return labels


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("hash"),
            F.col(node_col).alias("node"),
        )

    representatives = materialize(
        edges.groupBy("a")
        .agg(F.min(hash_sort_key("b")).alias("best"))
        .select(
            F.col("a").alias("node"),
            F.least(hash_sort_key("a"), F.col("best"))["node"].alias("component"),
        )
    )
    return _relabel_nodes(representatives, representatives, "component")


def _relabel_nodes(rows: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their labels, where present. ``labels`` must be materialized."""
    # Compute the salt up front, because relabelling can make rows identical.
    relabelled = rows.withColumn("_spread", F.xxhash64(*rows.columns))
    for column in columns:
        label_lookup = labels.select(
            F.col("node").alias(column), F.col("component").alias("_label")
        )
        joined = skew_aware_join(
            relabelled, label_lookup, [column], spread_by="_spread", how="left"
        )
        relabelled = joined.withColumn(column, F.coalesce("_label", column)).drop(
            "_label"
        )
    return relabelled.select(*rows.columns)
