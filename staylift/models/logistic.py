"""L2-regularized logistic regression, solved to convergence with Newton's method.

Fill values make a log's two event age features almost collinear, and gradient methods converge
slowly on such features. Newton's method is insensitive to this and needs only a few passes. In each
pass, tasks compute partial sums of the loss, gradient and Hessian, which Spark then aggregates.
Rows are serialized into Arrow batches once, to avoid per-value conversion on every pass.

The Hessian is approximated as block-diagonal, so its size grows linearly with the feature count.
Cross-block curvature is estimated from previous steps, as in L-BFGS.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from staylift.functions.sql import double, double_array_literal, quoted
from staylift.models.persistence import CompositeModel
from staylift.runtime import materialize

MAX_ITERATIONS = 500
BLOCK_FEATURES = 256

# The fit has converged once a step's expected decrease in total loss is below this threshold.
TOLERANCE = 1e-8

# Convergence is slower with multiple blocks, so add a tolerance relative to the loss.
RELATIVE_TOLERANCE = 1e-6

# A relative loss increase below this threshold is treated as floating-point rounding error.
ROUNDING_TOLERANCE = 1e-12

# Unroll the dot product up to this many terms for codegen; higher-order functions are interpreted.
MAX_WRITTEN_TERMS = 32


class RidgeLogistic(Estimator):
    """Minimizes the summed log loss plus ``|weights|² / (2 c)``.

    The intercept is not penalized and the features are not scaled.
    """

    def __init__(self, c: float = 1.0):
        super().__init__()
        self.c = c

    def _fit(self, dataset: DataFrame) -> RidgeLogisticModel:
        examples = dataset.select(vector_to_array("features"), "label", "weight")
        n_coefs = len(examples.first()[0]) + 1
        blocks = np.array_split(np.arange(n_coefs), -(-n_coefs // BLOCK_FEATURES))
        penalty = np.append(np.full(n_coefs - 1, 1 / self.c), 0)
        batches_df = materialize(_compress_batches(examples))

        def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, list[np.ndarray]]:
            loss, gradient, hessians = _loss_and_derivatives(batches_df, beta, blocks)
            hessians = [
                h + np.diag(penalty[block]) for h, block in zip(hessians, blocks)
            ]
            return loss + penalty @ beta**2 / 2, gradient + penalty * beta, hessians

        coefs, history = np.zeros(n_coefs), []
        loss, gradient, hessians = evaluate(coefs)
        step = _newton_step(gradient, hessians, blocks, history)
        for _ in range(MAX_ITERATIONS):
            trial = coefs - step
            if gradient @ step < TOLERANCE + RELATIVE_TOLERANCE * loss * (
                len(blocks) - 1
            ):
                return RidgeLogisticModel(
                    weights=trial[:-1].tolist(), intercept=trial[-1].item()
                )
            trial_loss, trial_gradient, hessians = evaluate(trial)
            if trial_loss > loss * (1 + ROUNDING_TOLERANCE):
                step = step / 2
                continue
            if len(blocks) > 1:
                history.append((-step, trial_gradient - gradient))
            coefs, loss, gradient = trial, trial_loss, trial_gradient
            step = _newton_step(gradient, hessians, blocks, history)
        raise RuntimeError(
            f"The logistic regression did not converge in {MAX_ITERATIONS} passes"
        )


class RidgeLogisticModel(CompositeModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.details["weights"]
        intercept = double(self.details["intercept"])
        if len(weights) <= MAX_WRITTEN_TERMS:
            terms = (
                f"get(_x, {i}) * {double(weight)}" for i, weight in enumerate(weights)
            )
            margin = f"IF(size(_x) = {len(weights)}, {' + '.join([intercept, *terms])}, NULL)"
        else:
            terms = f"zip_with(_x, {double_array_literal(weights)}, (x, w) -> x * w)"
            margin = f"aggregate({terms}, {intercept}, (a, b) -> a + b)"
        return dataset.withColumn("_x", vector_to_array("features")).selectExpr(
            *map(quoted, dataset.columns), f"1 / (1 + exp(-{margin})) AS prediction"
        )


def _newton_step(
    gradient: np.ndarray,
    hessians: list[np.ndarray],
    blocks: list[np.ndarray],
    history: list,
) -> np.ndarray:
    """Compute a block-diagonal Newton step, corrected by the L-BFGS two-loop recursion."""
    alphas = []
    for coef_delta, grad_delta in reversed(history):
        alphas.append(coef_delta @ gradient / (coef_delta @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step = np.concatenate(
        [np.linalg.solve(h, gradient[b]) for h, b in zip(hessians, blocks)]
    )
    for (coef_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += (alpha - grad_delta @ step / (coef_delta @ grad_delta)) * coef_delta
    return step


def _compress_batches(examples: DataFrame) -> DataFrame:
    """Serialize each Arrow batch of examples into a single compressed binary row."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write(batch)
            yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})

    return examples.mapInArrow(serialize, "batch BINARY")


def _loss_and_derivatives(
    batches_df: DataFrame, coefs: np.ndarray, blocks: list[np.ndarray]
) -> tuple[float, np.ndarray, list[np.ndarray]]:
    """Compute the log loss, gradient and Hessian blocks at ``coefs`` (weights, then intercept).

    A task emits each of these components as a single vector, regardless of its size.
    """
    offsets = np.cumsum(
        [0, 1, len(coefs), *(len(block) ** 2 for block in blocks)], dtype=np.int32
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for payload in (payload for rows in batches for payload in rows["batch"]):
            batch = pa.ipc.open_stream(
                payload.as_py(), options=options
            ).read_next_batch()
            features, label, weight = batch.columns
            x = features.flatten().to_numpy().reshape(len(batch), -1)
            x, y, w = (
                np.insert(x, x.shape[1], 1, axis=1),
                label.to_numpy(),
                weight.to_numpy(),
            )
            margin = x @ coefs
            p = np.exp(-np.logaddexp(0, -margin))
            loss = w @ (np.logaddexp(0, margin) - y * margin)
            gradient = (w * (p - y)) @ x
            x *= np.sqrt(w * p * (1 - p))[:, None]
            scaled = (x[:, block[0] : block[-1] + 1] for block in blocks)
            terms = np.concatenate(
                [[loss], gradient, *((z.T @ z).ravel() for z in scaled)]
            )
            sums = terms if sums is None else sums + terms
        if sums is not None:
            parts = pa.ListArray.from_arrays(offsets, sums)
            yield pa.record_batch({"part": np.arange(len(parts)), "terms": parts})

    partial_sums = batches_df.mapInArrow(
        sum_partition, "part BIGINT, terms ARRAY<DOUBLE>"
    )
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector("terms"))).alias("terms")
    totals = partial_sums.groupBy("part").agg(sum_expr).toArrow().sort_by("part")
    loss, gradient, *hessians = (part.values.to_numpy() for part in totals["terms"])
    return (
        loss[0],
        gradient,
        [h.reshape(len(block), -1) for h, block in zip(hessians, blocks)],
    )
