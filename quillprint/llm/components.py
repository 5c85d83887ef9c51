"""Connected components by iterative graph contraction.

In each iteration, every node is labelled with the lowest-ranked id among itself and its neighbours,
and nodes with the same label are merged. Ranking by id collapses typical stars and cliques
immediately. Every third iteration ranks by hash instead, which removes a constant fraction of the
nodes from any graph, including long paths. Each iteration is materialized to the shared directory.
Skew from high-degree nodes is handled by partial aggregation and salted joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quillprint.operators.skew import salted_join
from quillprint.session import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that an edge (``a``, ``b``) connects to another.

    Each component is identified by the id of one of its nodes.
    """
    label_mappings = []
    edges = store(edges.filter("a != b"), "links")
    while not edges.isEmpty():
        iteration = len(label_mappings)
        rank_expr = f"xxhash64({iteration}, name)" if iteration % 3 == 2 else "name"
        endpoints = edges.selectExpr("a", "b", "explode(array(a, b)) AS node")
        candidate_labels = endpoints.selectExpr("node", "explode(array(a, b)) AS name")
        labels = candidate_labels.groupBy("node").agg(
            expr(f"min_by(name, {rank_expr}) AS component")
        )
        label_mappings.append(store(labels, "names"))
        contracted_edges = (
            salted_join(endpoints, label_mappings[-1], ["node"], "a, b")
            .groupBy("a", "b")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"))
            .selectExpr("low AS a", "high AS b")
        )
        edges = store(contracted_edges.filter("a != b").distinct(), "links")
    components = (
        label_mappings.pop() if label_mappings else edges.toDF("node", "component")
    )
    for labels in reversed(label_mappings):
        final_labels = components.toDF("component", "final")
        resolved_labels = salted_join(
            labels, final_labels, ["component"], "node", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
        components = store(resolved_labels, "components")
    return components
