from random import Random

from pyspark.sql.functions import col, expr, lit

from perdure.operators.forest import traverse_ancestors
from tests.rows import create_df, values


def get_path_to_root(parents, node):
    """Return the path from `node` to its root, or None if it runs into a cycle."""
    path = [node]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return None
        path.append(parents[path[-1]])
    return path


def test_traversal_matches_sequential_reference(spark):
    rng = Random(3)
    parents = {
        n: rng.choice([n - 1] * 12 + [None, 999, n, rng.randrange(300)])
        for n in range(300)
    }
    paths = {node: get_path_to_root(parents, node) for node in parents}
    assert (
        None in paths.values() and max(len(path or []) for path in paths.values()) > 8
    )

    result_df = traverse_ancestors(
        create_df("id int, up int", parents.items()),
        "id",
        "up",
        top=col("id"),
        path=col("id"),
        sums={"weight": col("id")},
    )
    assert values(
        result_df, "id", "endless", "depth", "top", "lost_parent", "path", "weight"
    ) == [
        (
            (
                node,
                False,
                len(path) - 1,
                path[-1],
                parents[path[-1]],
                path[::-1],
                sum(n for n in parents if node in (paths[n] or [])),
            )
            if path
            else (node, True, None, None, None, None, None)
        )
        for node, path in paths.items()
    ]


def test_handles_long_chain_and_long_cycle_in_separate_scopes(spark):
    nodes_df = spark.range(2_000).selectExpr(
        "id", "explode(array('chain', 'ring')) AS scope"
    )
    edges_df = nodes_df.withColumn(
        "up", expr("if(scope = 'ring', (id + 1) % 2000, nullif(id - 1, -1))")
    )
    result_df = traverse_ancestors(
        edges_df, "id", "up", ["scope"], sums={"size": lit(1)}
    )
    assert values(result_df.filter("scope = 'chain'"), "id", "depth", "size") == [
        (n, n, 2_000 - n) for n in range(2_000)
    ]
    assert values(result_df.filter("scope = 'ring'"), "endless") == [True] * 2_000


def test_handles_empty_input(spark):
    assert (
        traverse_ancestors(
            create_df("id int, up int", []), "id", "up", sums={"size": lit(1)}
        ).count()
        == 0
    )
