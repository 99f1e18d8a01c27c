"""Apply transforms to separate column subsets and concatenate their output columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from riskloom.functions.sql import quote_identifier, quote_identifiers
from riskloom.operators.columns import columns_except, require_columns
from riskloom.transforms.stage import Learner, Stage

_INPUTS = "_union_inputs"
_PASSTHROUGH = "_union_carried"


class Branch(NamedTuple):
    """A stage and its input columns. Without a stage, the columns pass through unchanged."""

    columns: Sequence[str]
    stage: Estimator | Transformer | None = None


@dataclass(eq=False)
class FeatureUnionModel(Stage):
    """Outputs the unique ``key`` followed by each branch's output columns.

    Columns that must be hidden from a branch are packed into a passthrough struct to avoid a join.
    A stage's output is joined back on the key only if the stage drops unknown columns.
    """

    key: str
    branches: Sequence[Branch]

    def _transform(self, df: DataFrame) -> DataFrame:
        key = quote_identifier(self.key)
        outer_passthrough = [
            column for column in df.columns if column.startswith(_PASSTHROUGH)
        ]
        passthrough_column = f"{_PASSTHROUGH}_{len(outer_passthrough)}"
        result_df = df.selectExpr(key, *outer_passthrough, f"struct(*) AS {_INPUTS}")
        for columns, stage in self.branches:
            input_exprs = [
                f"{_INPUTS}.{column} AS {column}"
                for column in quote_identifiers(columns)
            ]
            existing_columns = columns_except(result_df, self.key, *outer_passthrough)
            passthrough_expr = f"struct({', '.join(quote_identifiers(existing_columns))}) AS {passthrough_column}"
            branch_df = result_df.selectExpr(
                key, *outer_passthrough, passthrough_expr, *input_exprs
            )
            if stage is not None:
                branch_df = require_columns(
                    stage.transform(branch_df), [self.key], "a branch's output"
                )
            new_columns = columns_except(
                branch_df, self.key, *outer_passthrough, passthrough_column
            )
            if duplicate_columns := sorted(set(new_columns) & set(existing_columns)):
                raise ValueError(
                    f"several branches give the columns {', '.join(duplicate_columns)}"
                )
            if passthrough_column in branch_df.columns:
                result_df = branch_df.selectExpr(
                    key,
                    *outer_passthrough,
                    f"{passthrough_column}.*",
                    *quote_identifiers(new_columns),
                )
            else:
                result_df = result_df.join(
                    branch_df.selectExpr(key, *quote_identifiers(new_columns)), self.key
                )
        return result_df.drop(_INPUTS)


@dataclass(eq=False)
class FeatureUnion(Learner):
    """Fits each branch's estimator, if any, on the key and that branch's input columns."""

    key: str
    branches: Sequence[Branch]

    def _fit(self, df: DataFrame) -> FeatureUnionModel:
        def fit_branch(branch: Branch) -> Branch:
            if not isinstance(branch.stage, Estimator):
                return branch
            branch_df = df.selectExpr(*quote_identifiers([self.key, *branch.columns]))
            return Branch(branch.columns, branch.stage.fit(branch_df))

        return FeatureUnionModel(
            self.key, [fit_branch(Branch(*branch)) for branch in self.branches]
        )
