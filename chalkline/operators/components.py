"""Connected components of members that share link keys, over paths of any length."""

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from chalkline.sources.scratch import materialize

# Contract the graph until no scope exceeds this edge count, then union-find each scope in one task.
MAX_EDGES_PER_TASK = 250_000


def find_connected_components(
    members_df: DataFrame,
    links_df: DataFrame,
    link_keys: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Label each distinct `member` with the smallest member of its connected component.

    Members are connected if their rows in `links_df`, which is read twice, match on `link_keys`.
    Each value of `scope` is a separate graph. Returns the scope columns, `member`, `smallest`
    and `size`.
    """
    scope = list(scope)
    roots_df = find_component_roots(
        _build_star_edges(links_df, [*scope, *link_keys], scope), scope
    )
    member_roots_df = materialize(
        members_df.select(*scope, col("member").alias("node"))
        .distinct()
        .join(roots_df, [*scope, "node"], "left")
        .selectExpr(*scope, "node AS member", "coalesce(root, node) AS root")
    )
    components_df = member_roots_df.groupBy(*scope, "root").agg(
        F.min("member").alias("smallest"), count("*").alias("size")
    )
    labeled_df = member_roots_df.join(materialize(components_df), [*scope, "root"])
    return labeled_df.select(*scope, "member", "smallest", "size")


def _build_star_edges(
    links_df: DataFrame, link_keys: list[str], scope: list[str]
) -> DataFrame:
    """Connect each link's members to its smallest member, avoiding a quadratic edge count."""
    hubs_df = links_df.groupBy(link_keys).agg(
        F.min("member").alias("hub"), count("*").alias("n")
    )
    edges_df = links_df.join(materialize(hubs_df.where("n > 1")), link_keys).where(
        "member <> hub"
    )
    return edges_df.selectExpr(*scope, "hub AS a", "member AS b").distinct()


def find_component_roots(
    edges_df: DataFrame, scope: Sequence[str] = (), max_edges: int | None = None
) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to the `root` of its connected component.

    Each iteration merges every node into the neighbour with the lowest hash. Reseeding the hash
    each time shrinks the graph by a constant factor for any topology, including long chains
    (Bögeholz, Brand and Todor: In-database connected component analysis, 2020). A single task runs
    union-find on each scope's last `max_edges` edges (default: `MAX_EDGES_PER_TASK`).
    """
    scope = list(scope)
    max_edges = max_edges or MAX_EDGES_PER_TASK
    merge_history = []
    for seed in itertools.count():
        edges_df = materialize(edges_df)
        if edges_df.groupBy(scope).count().where(f"count > {max_edges}").isEmpty():
            break
        merge_history.append(materialize(_select_merge_targets(edges_df, scope, seed)))
        edges_df = _contract_edges(edges_df, merge_history[-1], scope)
    roots_df = _run_union_find(edges_df, scope)
    for targets_df in reversed(merge_history):
        target_roots_df = roots_df.withColumnRenamed("node", "target")
        roots_df = targets_df.join(
            target_roots_df, [*scope, "target"], "left"
        ).selectExpr(*scope, "node", "coalesce(root, target) AS root")
    return roots_df


def _select_merge_targets(
    edges_df: DataFrame, scope: list[str], seed: int
) -> DataFrame:
    endpoints_df = edges_df.selectExpr(
        *scope,
        f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS lower",
        "explode(array(a, b)) AS node",
    )
    min_hash_node = expr(f"min_by(lower, xxhash64({seed}, lower)) AS target")
    return endpoints_df.groupBy(*scope, "node").agg(min_hash_node)


def _contract_edges(
    edges_df: DataFrame, targets_df: DataFrame, scope: list[str]
) -> DataFrame:
    for endpoint in ("a", "b"):
        mapping_df = targets_df.selectExpr(
            *scope, f"node AS {endpoint}", f"target AS new_{endpoint}"
        )
        edges_df = edges_df.join(mapping_df, [*scope, endpoint])
    loop_free_df = edges_df.where("new_a <> new_b")
    canonical_df = loop_free_df.selectExpr(
        *scope, "least(new_a, new_b)", "greatest(new_a, new_b)"
    )
    return canonical_df.toDF(*scope, "a", "b").distinct()


def _run_union_find(edges_df: DataFrame, scope: list[str]) -> DataFrame:
    def union_find(table: pa.Table) -> pa.Table:
        parent = {}

        def find(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist()):
            parent[find(b)] = find(a)
        nodes, node_type = list(parent), table["a"].type
        return pa.table(
            {name: pa.repeat(table[name][0], len(nodes)) for name in scope}
            | {
                "node": pa.array(nodes, node_type),
                "root": pa.array(map(find, nodes), node_type),
            }
        )

    return edges_df.groupBy(scope).applyInArrow(
        union_find, edges_df.toDF(*scope, "node", "root").schema
    )
