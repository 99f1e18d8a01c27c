"""Early stopping on validation AUC."""

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sql import quote_identifier
from riskloom.models.scoring import BatchSplitEvaluator, build_model_inputs
from riskloom.models.trees import Tree
from riskloom.operators.auc_series import series_auc
from riskloom.sources.workspace import checkpoint

AucCurve = Sequence[float | None]


class EarlyStoppingResult(NamedTuple):
    """The number of trees to keep (``best``) and the number evaluated (``reached``)."""

    best: int
    reached: int


def find_stopping_point(curve: AucCurve, patience: int) -> EarlyStoppingResult:
    """Scan an AUC curve until it ends or fails to strictly improve for ``patience`` iterations."""
    best_iteration = min(len(curve), 1)
    for iteration, auc in enumerate(curve, 1):
        if auc is not None and auc > curve[best_iteration - 1]:
            best_iteration = iteration
        if iteration - best_iteration >= patience:
            return EarlyStoppingResult(best_iteration, iteration)
    return EarlyStoppingResult(best_iteration, len(curve))


def staged_auc(
    df: DataFrame, label_col: str, folds: Sequence[Sequence[Tree]]
) -> list[AucCurve]:
    """Compute the exact AUC after each boosting iteration, for each fold."""
    features, inputs = build_model_inputs(df, [dict(enumerate(folds))])
    inputs_df = checkpoint(
        df.select(quote_identifier(label_col), inputs.alias("_inputs"))
    )

    def iter_staged_margins(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        labels = batch.column(0).to_numpy(zero_copy_only=False)
        evaluator = BatchSplitEvaluator(
            features, batch.column(1).flatten(), batch.num_rows
        )
        series_id = 0
        for trees in folds:
            margins = np.zeros(batch.num_rows)
            for tree in trees:
                margins = margins + evaluator.leaf_values(tree)
                yield series_id, margins, labels
                series_id += 1

    n_series = sum(map(len, folds))
    auc_df = series_auc(inputs_df, iter_staged_margins, n_series, inputs_df.count())
    ordered_aucs = map(
        dict(auc_df.select("series", "auc").collect()).get, range(n_series)
    )
    return [list(islice(ordered_aucs, len(trees))) for trees in folds]
