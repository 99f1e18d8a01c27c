"""Boosted-tree models and their storage format: a table with one row per tree."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.bounded import create_local_table
from riskloom.operators.columns import require_columns

# Models are sent to every task. These limits bound model size regardless of data volume.
MAX_TREES = 50_000
MAX_DEPTH = 10

TREES_SCHEMA = (
    "tree_id bigint, model_name string, fold int, tree_no int,"
    " nodes array<struct<feature: string, threshold: double, left_levels: array<string>,"
    " missing_left: boolean, left_node: int, right_node: int, leaf_value: double, cover: bigint>>"
)


class Node(NamedTuple):
    """A split node, or a leaf if ``feature`` is ``None``.

    Nulls go left if ``missing_left`` is set. Numeric values go left if they are at most
    ``threshold``, and strings if they are in ``left_levels``. ``leaf_value`` is in log-odds, and
    ``cover`` is the number of training rows that reached the node.
    """

    feature: str | None = None
    threshold: float | None = None
    left_levels: tuple[str, ...] | None = None
    missing_left: bool | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None
    cover: int = 1

    @property
    def is_leaf(self) -> bool:
        """Whether the node is a leaf."""
        return self.feature is None

    @property
    def rule(self) -> tuple:
        """The fields that define the split condition."""
        return self[:4]


class Tree(NamedTuple):
    """A decision tree: its number within the fold and its nodes, root first."""

    number: int
    nodes: Sequence[Node]


# Maps each fold to its ordered trees. A row's margin for a fold is the sum of its leaf values.
Ensemble = Mapping[int, Sequence[Tree]]


def get_used_features(ensembles: Iterable[Ensemble]) -> list[str]:
    """Return the distinct features used in any split, sorted by code point."""
    trees = (
        tree for ensemble in ensembles for fold in ensemble.values() for tree in fold
    )
    return sorted(
        {node.feature for tree in trees for node in tree.nodes if not node.is_leaf}
    )


def load_models(trees_df: DataFrame) -> dict[str, Ensemble]:
    """Load all models from a trees table, keyed by model name."""
    columns = ["model_name", "fold", "tree_no", "nodes"]
    selected_df = require_columns(trees_df, columns, "the model table").select(*columns)
    arrow_table = selected_df.limit(MAX_TREES + 1).toArrow()
    if arrow_table.num_rows > MAX_TREES:
        raise ValueError(
            f"the models have over {MAX_TREES} trees together; load them one by one"
        )
    models: dict[str, dict[int, list[Tree]]] = defaultdict(dict)
    for row in arrow_table.sort_by(
        [(column, "ascending") for column in columns[:3]]
    ).to_pylist():
        tree = Tree(row["tree_no"], [_parse_node(fields) for fields in row["nodes"]])
        models[row["model_name"]].setdefault(row["fold"], []).append(tree)
    return dict(models)


def load_model(trees_df: DataFrame, name: str) -> Ensemble:
    """Load a single model from a trees table by name."""
    models = load_models(trees_df.filter(F.col("model_name") == name))
    if name not in models:
        raise ValueError(f"the model table holds no model named {name!r}")
    return models[name]


def build_trees_table(spark: SparkSession, models: Mapping[str, Ensemble]) -> DataFrame:
    """Serialize models to a DataFrame with one row per tree."""
    rows = (
        (name, fold, tree.number, [tuple(node) for node in tree.nodes])
        for name, ensemble in models.items()
        for fold, fold_trees in ensemble.items()
        for tree in fold_trees
    )
    return create_local_table(
        spark, ((i, *row) for i, row in enumerate(rows, 1)), TREES_SCHEMA
    )


def _parse_node(fields: dict) -> Node:
    node = Node(**fields)
    return (
        node
        if node.left_levels is None
        else node._replace(left_levels=tuple(node.left_levels))
    )
