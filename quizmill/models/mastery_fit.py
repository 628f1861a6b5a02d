"""Fitting of per-subject knowledge-tracing rates to students' full answer sequences.

Single-block sequences use the forward algorithm, vectorised across sequences. A sequence's
likelihood is also a product of 2x2 matrices, so longer sequences are reduced to block products in
parallel, which are then combined. Each pass over the data evaluates every subject's log-likelihood
on a finite-difference stencil around its trial parameters and derives a Newton step from it.
"""

import sys
from collections.abc import Iterator
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    exp,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
)

from quizmill.models.mastery import (
    BLOCK_SIZE,
    DEFAULT_RATES,
    RATE_NAMES,
    build_outcome_blocks,
    rates_table,
)
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize
from quizmill.session import get_shuffle_partitions
from quizmill.sources.store import OutputFolder
from quizmill.sources.tables import read_quiz

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each rate is its upper bound times the sigmoid of an unconstrained parameter. Guess and slip stay
# below 0.5 to prevent label switching between the two states. A Gaussian prior shrinks subjects
# with few answers towards the default rates.
_RATE_UPPER_BOUNDS = np.array([1.0, 1.0, 1.0, 0.5, 0.5])
_PRIOR_MEAN = -np.log(_RATE_UPPER_BOUNDS / astuple(DEFAULT_RATES) - 1)

_FINITE_DIFF_STEP = 1e-3
_IDENTITY = np.eye(len(_RATE_UPPER_BOUNDS))
_PARAMETER_PAIRS = np.triu_indices(len(_IDENTITY), 1)
_STENCIL = _FINITE_DIFF_STEP * np.vstack(
    [
        0 * _IDENTITY[0],
        _IDENTITY,
        -_IDENTITY,
        _IDENTITY[_PARAMETER_PAIRS[0]] + _IDENTITY[_PARAMETER_PAIRS[1]],
    ]
)

_MAX_STEP = 2.0
_TOLERANCE = 1e-3
_ATTEMPTS_PER_CHUNK = 10_000


def _multiply_factors(factors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Multiply each consecutive run of factors in time order, using pairwise reduction.

    A factor has five rows with one value per stencil point: the log scale and the matrix entries
    ``(a, b, c, d)``, normalised to sum to 1.
    """
    while len(factors) > len(lengths):
        position = np.arange(len(factors)) - np.repeat(
            lengths.cumsum() - lengths, lengths
        )
        odd_idx = np.flatnonzero(position % 2)
        log_scale, a, b, c, d = factors[odd_idx].swapaxes(0, 1)
        prev_log_scale, e, f, g, h = factors[odd_idx - 1].swapaxes(0, 1)
        product = [a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h]
        factors[odd_idx - 1] = _normalise_factors(product, log_scale + prev_log_scale)
        factors = factors[position % 2 == 0]
        lengths = (lengths + 1) // 2
    return factors


def _normalise_factors(
    entries: list[np.ndarray], log_scale: np.ndarray | float = 0.0
) -> np.ndarray:
    total = sum(entries)
    return np.stack(
        [log_scale + np.log(total), *(entry / total for entry in entries)], axis=1
    )


def _to_list_array(factors: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(factors) + 1, dtype=np.int32) * 5 * len(_STENCIL)
    return pa.ListArray.from_arrays(offsets, factors.ravel())


def _attempt_factors(
    correct: np.ndarray, is_first: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Build one factor per attempt, including the mastery prior in the first of each sequence.

    This makes the scale of a full sequence's product equal to its likelihood.
    """
    prior, learn, forget, guess, slip = np.moveaxis(rates, -1, 0)
    correct = correct[:, None]
    is_first = is_first[:, None]
    mastered = np.where(correct, 1 - slip, slip) * np.where(is_first, prior, 1)
    unmastered = np.where(correct, guess, 1 - guess) * np.where(is_first, 1 - prior, 1)
    return _normalise_factors(
        [
            (1 - forget) * mastered,
            learn * unmastered,
            forget * mastered,
            (1 - learn) * unmastered,
        ]
    )


def _stencil_rates(trials: pa.Array) -> np.ndarray:
    """Return the five rates at each stencil point around each trial."""
    points = trials.flatten().to_numpy().reshape(len(trials), 1, -1) + _STENCIL
    return _RATE_UPPER_BOUNDS / (1 + np.exp(-points))


def _compute_block_products(
    outcomes: pa.Array, opens: pa.Array, trials: pa.Array
) -> pa.Array:
    block_lengths = outcomes.value_lengths().to_numpy()
    chunk_starts = np.unique(
        block_lengths.cumsum() // _ATTEMPTS_PER_CHUNK, return_index=True
    )[1]
    products = []
    for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
        lengths = block_lengths[chunk]
        rates = np.repeat(_stencil_rates(trials[chunk]), lengths, axis=0)
        is_first = np.zeros(lengths.sum(), bool)
        is_first[lengths.cumsum() - lengths] = opens[chunk]
        factors = _attempt_factors(np.array(outcomes[chunk].flatten()), is_first, rates)
        products.append(_multiply_factors(factors, lengths))
    return _to_list_array(np.concatenate(products))


def _merge_block_products(runs: pa.Array) -> pa.Array:
    factors = runs.flatten().flatten().to_numpy().reshape(-1, 5, len(_STENCIL))
    return _to_list_array(
        _multiply_factors(factors.copy(), runs.value_lengths().to_numpy())
    )


def _merge_blocks(blocks: DataFrame, parent_expr: str) -> DataFrame:
    """Group each sequence's blocks by ``parent_expr`` and multiply their matrices in order."""
    sorted_products = sort_array(collect_list(struct("block", "product")))["product"]
    runs = blocks.groupBy("usuario", "assunto", expr(parent_expr).alias("parent"))
    product = arrow_udf(_merge_block_products, "array<double>")("run")
    return runs.agg(sorted_products.alias("run")).select(
        "usuario", "assunto", col("parent").alias("block"), product.alias("product")
    )


def _log_likelihoods(
    outcomes: pa.Array, subject_idx: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihoods of complete sequences per subject and stencil point.

    ``subject_idx`` maps each sequence to its row in ``rates``. Sequences are sorted by descending
    length, so those still active at any step are the leading rows.
    """
    prior, learn, forget, guess, slip = np.moveaxis(rates, -1, 0)
    emission_mastered = np.vstack([slip, 1 - slip])
    emission_unmastered = np.vstack([1 - guess, guess])
    lengths = outcomes.value_lengths().to_numpy()
    emission_rows = np.repeat(subject_idx, lengths) + len(rates) * np.array(
        outcomes.flatten()
    )
    order = np.argsort(-lengths, kind="stable")
    offsets, subject_idx = (lengths.cumsum() - lengths)[order], subject_idx[order]
    mastery = prior[subject_idx]
    learn = learn[subject_idx]
    retention = (1 - forget)[subject_idx]
    log_likelihoods = np.zeros_like(mastery)
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    ):
        rows = emission_rows[offsets[:num_active] + step]
        mastery = mastery[:num_active]
        joint_mastered = mastery * emission_mastered[rows]
        joint_unmastered = (1 - mastery) * emission_unmastered[rows]
        likelihood = joint_mastered + joint_unmastered
        log_likelihoods[:num_active] += np.log(likelihood)
        mastery = (
            joint_mastered * retention[:num_active]
            + joint_unmastered * learn[:num_active]
        ) / likelihood
    return np.stack(
        [np.bincount(subject_idx, column) for column in log_likelihoods.T], axis=1
    )


def _aggregate_sequence_likelihoods(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of complete sequences to one row of log-likelihoods per subject."""
    for batch in filter(len, batches):
        encoded_subjects = batch["assunto"].dictionary_encode()
        subject_idx = encoded_subjects.indices.to_numpy()
        trials = batch["trial"].take(np.unique(subject_idx, return_index=True)[1])
        log_likelihoods = _log_likelihoods(
            batch["outcomes"], subject_idx, _stencil_rates(trials)
        )
        yield pa.record_batch(
            {"assunto": encoded_subjects.dictionary, "product": list(log_likelihoods)}
        )


def _stencil_losses(
    blocks: DataFrame, trials: DataFrame, has_long_sequences: bool
) -> DataFrame:
    """Compute each subject's negative log-likelihood at every stencil point around its trial."""
    trial_blocks = lookup_join(blocks, trials, ["assunto"], "inner")
    short_sequences = trial_blocks.filter("is_whole").select(
        "assunto", "outcomes", "trial"
    )
    partials = short_sequences.mapInArrow(
        _aggregate_sequence_likelihoods, "assunto string, product array<double>"
    )
    if has_long_sequences:
        product = arrow_udf(_compute_block_products, "array<double>")(
            "outcomes", "opens", "trial"
        )
        block_products = trial_blocks.filter("NOT is_whole").withColumn(
            "product", product
        )
        merged_blocks = _merge_blocks(block_products, f"block DIV {BLOCK_SIZE}")
        partials = partials.union(
            _merge_blocks(merged_blocks, "0L").select("assunto", "product")
        )
    losses = array(*(-F.sum(get("product", point)) for point in range(len(_STENCIL))))
    return partials.groupBy("assunto").agg(losses.alias("losses"))


def _newton_step(losses: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    """Compute a finite-difference Newton step.

    Using the absolute eigenvalues of the Hessian guarantees a descent direction.
    """
    centre, forward, backward, cross = np.split(
        losses, np.cumsum([1, len(_IDENTITY), len(_IDENTITY)])
    )
    gradient = (forward - backward) / (2 * _FINITE_DIFF_STEP) + parameters - _PRIOR_MEAN
    second_diffs = np.diag(forward + backward - 2 * centre)
    second_diffs[_PARAMETER_PAIRS] = (
        cross - forward[_PARAMETER_PAIRS[0]] - forward[_PARAMETER_PAIRS[1]] + centre
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        second_diffs / _FINITE_DIFF_STEP**2 + _IDENTITY, UPLO="U"
    )
    step = -eigenvectors @ (
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 0.1)
    )
    return step * _MAX_STEP / max(np.linalg.norm(step), _MAX_STEP)


def _advance_line_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accept each trial whose penalised loss is no worse than at ``best``, or halve the step."""
    for batch in batches:
        states = batch.to_pylist()
        for state in (state for state in states if state["losses"]):
            trial = np.array(state["trial"])
            losses = np.array(state["losses"])
            penalised_loss = losses[0] + ((trial - _PRIOR_MEAN) ** 2).sum() / 2
            step = (trial - state["best"]) / 2
            if penalised_loss <= state["penalised"]:
                state.update(best=trial, loss=losses[0], penalised=penalised_loss)
                step = _newton_step(losses, trial)
            state["default_loss"] = state["default_loss"] or losses[0]
            state["trial"] = (
                state["best"] + step if np.abs(step).max() > _TOLERANCE else None
            )
        yield pa.RecordBatch.from_pylist(states, batch.schema)


def _build_sequence_blocks(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Build outcome blocks, flagging a sequence's first (``opens``) or only (``is_whole``) block."""
    blocks = materialize(build_outcome_blocks(questions, answers))
    sequence_stats = blocks.groupBy("usuario", "assunto").agg(
        F.min("block").alias("first_block"), (count("*") == 1).alias("is_whole")
    )
    with_stats = lookup_join(blocks, sequence_stats, ["usuario", "assunto"])
    # Blocks are small but CPU-intensive, so partitions must not be coalesced by size.
    repartitioned = with_stats.repartition(
        get_shuffle_partitions(blocks.sparkSession), "usuario", "block"
    )
    return materialize(repartitioned.withColumn("opens", expr("block = first_block")))


def fit_mastery_model(
    questions: DataFrame, answers: DataFrame, max_passes: int = 200
) -> DataFrame:
    """Return one row per subject with its ``attempts`` and the five fitted ``MasteryRates``.

    The rates are the maximum a posteriori estimate over all of the subject's sequences.
    ``log_loss`` is their mean one-step-ahead prediction loss, and ``default_log_loss`` is the same
    for the default rates. Raises ``RuntimeError`` if the fit does not converge in ``max_passes``.
    """
    blocks = _build_sequence_blocks(questions, answers)
    has_long_sequences = not blocks.filter("NOT is_whole").isEmpty()
    initial_params = lit(_PRIOR_MEAN.tolist())
    states = blocks.groupBy("assunto").agg(F.sum(size("outcomes")).alias("attempts"))
    states = states.withColumns(
        {
            "trial": initial_params,
            "best": initial_params,
            "penalised": lit(float("inf")),
        }
    )
    states = materialize(
        states.withColumns({"loss": lit(0.0), "default_loss": lit(0.0)})
    )
    for _ in range(max_passes):
        trials = states.select("assunto", "trial").dropna()
        with_losses = states.join(
            _stencil_losses(blocks, trials, has_long_sequences), "assunto", "left"
        )
        states = materialize(
            with_losses.mapInArrow(_advance_line_search, with_losses.schema).drop(
                "losses"
            )
        )
        if states.dropna(subset="trial").isEmpty():
            break
    else:
        raise RuntimeError(f"the mastery rates did not converge in {max_passes} passes")

    rates = (
        (upper_bound / (1 + exp(-get("best", i)))).alias(name)
        for i, (name, upper_bound) in enumerate(
            zip(RATE_NAMES, _RATE_UPPER_BOUNDS.tolist())
        )
    )
    return states.select(
        "assunto",
        "attempts",
        *rates,
        expr("loss / attempts AS log_loss"),
        expr("default_loss / attempts AS default_log_loss"),
    )


def run_fit_mastery_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each subject's prior, learn, forget, guess and slip rates."""
    fitted = fit_mastery_model(*read_quiz(spark, data_dir))
    rates_table(OutputFolder(spark, output_dir)).replace(fitted)
    return fitted
