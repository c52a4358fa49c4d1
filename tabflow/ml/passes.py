"""Iterative model fitting by repeated aggregation, for model families that Spark ML does not provide.

In each pass, tasks reduce their cached rows to a vector of partial sums, Spark aggregates the vectors, and the totals
advance the fit by one step. Only the sums and the model state cross the network. All candidates and folds of a search
share each pass, so a search takes as many passes as its slowest fit. Every fit uses this path regardless of table size.
"""

from __future__ import annotations

import gc
import math
import pickle
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched, chain, count, groupby
from operator import itemgetter
from typing import Any, ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from tabflow.functions.matrices import (
    compress_value,
    decompress_value,
    to_matrix,
    iter_rows,
)
from tabflow.ml.examples import BLOCK_CELLS, MIN_BLOCKS, TrainingSet
from tabflow.ml.learner import Learner
from tabflow.ml.vocabulary import FOLD_COL
from tabflow.session import cut_lineage
from tabflow.sources.shipping import ship_package

# Maximum number of partial sums combined at one node of the tree aggregation.
FAN_IN = 32

# Partial sums of up to this many blocks are collected to the driver, so small fits avoid a shuffle in every pass.
MAX_COLLECTED_BLOCKS = 8

# Allocating and serializing a block's sums costs as much as processing thousands of rows, as does launching a task.
# If the solvers allow it, blocks are merged up to about JOINED_ROWS rows, and each task reads up to
# COALESCED_PARTITIONS partitions.
JOINED_ROWS = 45_000
COALESCED_PARTITIONS = 4

# Intervals, in steps, at which per-row state is re-cached and checkpointed to the shared directory, respectively.
CARRY_EVERY = 16
CHECKPOINT_EVERY = 64

_BLOCKS_SCHEMA = pa.schema(
    {"fold": pa.int32(), "block": pa.binary(), "carried": pa.binary()}
)
_SUMS_SCHEMA = pa.schema(
    {"fold": pa.int32(), "slot": pa.int32(), "sender": pa.int32(), "sums": pa.binary()}
)
_STATES_SCHEMA = pa.schema(
    {"fold": pa.int32(), "slot": pa.int32(), "done": pa.bool_(), "state": pa.binary()}
)


class FitKey(NamedTuple):
    """Identifies one of several concurrent fits. `slot` is the index of the solver within its fold."""

    fold: int
    slot: int


class Block(NamedTuple):
    """A shuffled random subset of a fold. `watched` flags the 10% of rows held out for early stopping.

    Block membership, row order and the holdout flag all derive from the row keys, not from the input partitioning.
    """

    features: Any
    labels: np.ndarray
    watched: np.ndarray


class Solver(ABC):
    """The state of a single fit. Set `joins_blocks` if its sums do not depend on how rows are grouped into blocks."""

    done = False
    carries: ClassVar[bool] = False
    joins_blocks: ClassVar[bool] = False

    @abstractmethod
    def measure(self, block: Block, carried: Any) -> np.ndarray:
        """Compute this block's partial sums for the next step."""

    @abstractmethod
    def advance(self, totals: np.ndarray) -> None:
        """Advance the fit by one step using the sums aggregated over all blocks."""

    @abstractmethod
    def result(self, flushed_steps: list) -> Any:
        """Build the result of the fit, given all steps previously returned by `settle`."""

    @classmethod
    def measure_all(
        cls, solvers: Sequence[Self], block: Block, carried: Sequence[Any]
    ) -> Iterable[np.ndarray]:
        """Call `measure` for each solver of a fold. Model families that can share work across fits override this."""
        return (
            solver.measure(block, row_state)
            for solver, row_state in zip(solvers, carried)
        )

    def carry(self, block: Block, carried: Any) -> Any:
        """Return the per-row state to cache with the block, so that earlier steps need not be reapplied."""
        return carried

    def settle(self) -> list:
        """Remove and return the steps that `carry` just cached, so they are no longer serialized with the solver."""
        return []


def run_solvers(
    examples: TrainingSet,
    solvers: Mapping[FitKey, Solver],
    encode: Callable[[int, np.ndarray], Any],
    decode: Callable[[Any], Any] = lambda cached: cached,
) -> dict[FitKey, Any]:
    """Run all solvers to completion. They must belong to the same model family.

    `encode(fold, matrix)` converts a block's features to their cached representation, and `decode` converts that to
    the representation passed to `measure`.
    """
    ship_package(examples.rows.sparkSession)
    active_states = {
        fit_key: pickle.dumps(solver) for fit_key, solver in solvers.items()
    }
    has_row_state = any(solver.carries for solver in solvers.values())
    flushed_steps, results = defaultdict(list), {}
    num_tasks, merge_factor = _plan_parallelism(examples, list(solvers.values()))
    cached_dfs = [
        cut_lineage(_pack(examples, encode, num_tasks, merge_factor)).persist()
    ]
    try:
        for step in count(1):
            for fit_key, done, state in _one_pass(
                cached_dfs[-1], active_states, examples, num_tasks, decode
            ):
                active_states[fit_key] = state
                if done:
                    results[fit_key] = pickle.loads(active_states.pop(fit_key)).result(
                        flushed_steps.pop(fit_key, [])
                    )
            if not active_states:
                return results
            while len(cached_dfs) > 1:
                cached_dfs.pop(0).unpersist()
            if has_row_state and step % CARRY_EVERY == 0:
                blocks_df = _update_block_state(cached_dfs[-1], dict(active_states))
                cached_dfs.append(
                    (
                        cut_lineage(blocks_df)
                        if step % CHECKPOINT_EVERY == 0
                        else blocks_df
                    ).persist()
                )
                for fit_key, state in active_states.items():
                    solver = pickle.loads(state)
                    flushed_steps[fit_key] += solver.settle()
                    active_states[fit_key] = pickle.dumps(solver)
    finally:
        for blocks_df in cached_dfs:
            blocks_df.unpersist()


def solve_with_iteration_limits(
    learners: Sequence[Learner],
    examples: TrainingSet,
    start: Callable[[Learner, int, list[int]], Solver],
    encode: Callable[[int, np.ndarray], Any],
) -> list[list[Any]]:
    """Implement `Learner.fit_many` for families with a `max_iter`. Learners differing only in `max_iter` share a fit.

    `start(learner, fold, limits)` creates a solver whose result maps each iteration limit to the model at that point.
    """
    limits = defaultdict(set)
    for learner in learners:
        limits[replace(learner, max_iter=0)].add(learner.max_iter)
    slots = {learner: slot for slot, learner in enumerate(limits)}
    folds = range(examples.folds)
    solvers = {
        FitKey(fold, slot): start(learner, fold, sorted(limits[learner]))
        for learner, slot in slots.items()
        for fold in folds
    }
    results = run_solvers(examples, solvers, encode)
    return [
        [
            results[fold, slots[replace(learner, max_iter=0)]][learner.max_iter]
            for fold in folds
        ]
        for learner in learners
    ]


def _to_record_batch(schema: pa.Schema, rows: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def _plan_parallelism(
    examples: TrainingSet, solvers: Sequence[Solver]
) -> tuple[int, int]:
    """Return the number of tasks per pass and the number of blocks to merge. Neither depends on the cluster."""
    if not all(solver.joins_blocks for solver in solvers):
        return examples.partitions, 1
    merge_factor = max(
        min(JOINED_ROWS, BLOCK_CELLS // examples.width)
        * examples.blocks
        // examples.count,
        1,
    )
    if len(solvers) > 1:
        return examples.partitions, merge_factor
    full_tasks = min(math.ceil(examples.blocks / merge_factor), FAN_IN)
    return (
        min(
            max(
                MIN_BLOCKS,
                full_tasks,
                math.ceil(examples.partitions / COALESCED_PARTITIONS),
            ),
            examples.partitions,
        ),
        merge_factor,
    )


def _pack(
    examples: TrainingSet,
    encode: Callable[[int, np.ndarray], Any],
    tasks: int,
    joined: int,
) -> DataFrame:
    """Serialize the arranged examples into `tasks` partitions, with one row per `joined` blocks of a fold."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            (
                batch[FOLD_COL][start].as_py(),
                batch["block"][start].as_py(),
                batch.slice(start, size),
            )
            for batch in batches
            for start, size in sorted(
                zip(
                    *np.unique(batch["block"], return_index=True, return_counts=True)[
                        1:
                    ]
                )
            )
        )
        for fold, fold_slices in groupby(slices, itemgetter(0)):
            blocks = (
                [batch_slice for *_, batch_slice in group]
                for _, group in groupby(fold_slices, itemgetter(1))
            )
            for block_group in batched(blocks, joined):
                merged = pa.concat_batches(list(chain(*block_group)))
                is_validation = merged["watched"].to_numpy(zero_copy_only=False)
                block = Block(
                    encode(fold, to_matrix(merged["features"])),
                    merged["label"].to_numpy(),
                    is_validation,
                )
                # Compress the block: sending it to a Python worker in every pass costs far more than decompressing it.
                yield _to_record_batch(
                    _BLOCKS_SCHEMA, [(fold, compress_value(block), pickle.dumps({}))]
                )

    block_cols = examples.block.alias("block"), expr(
        "pmod(xxhash64(key, 'watched'), 10) = 0 as watched"
    )
    arranged_df = (
        examples.rows.coalesce(tasks) if tasks < examples.partitions else examples.rows
    )
    return arranged_df.select(FOLD_COL, "label", "features", *block_cols).mapInArrow(
        serialize_blocks, from_arrow_schema(_BLOCKS_SCHEMA)
    )


def _iter_active_folds(
    batches: Iterable[pa.RecordBatch], states: Mapping[FitKey, bytes]
) -> Iterator[tuple]:
    """Yield (fold, solvers, blocks) for each fold with active fits. Each block is (bytes, `Block`, per-row state)."""
    for fold, rows in groupby(iter_rows(batches), itemgetter(0)):
        if solvers := {
            fit_key: pickle.loads(state)
            for fit_key, state in states.items()
            if fit_key.fold == fold
        }:
            yield fold, solvers, (
                (compressed, decompress_value(compressed), pickle.loads(row_states))
                for _, compressed, row_states in rows
            )


def _update_block_state(blocks: DataFrame, states: Mapping[FitKey, bytes]) -> DataFrame:
    # The states are captured in the closure, so a lost partition can be recomputed at any later time.
    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, solvers, fold_blocks in _iter_active_folds(batches, states):
            for compressed, block, row_states in fold_blocks:
                updated = {
                    fit_key: solver.carry(block, row_states.get(fit_key))
                    for fit_key, solver in solvers.items()
                }
                yield _to_record_batch(
                    _BLOCKS_SCHEMA, [(fold, compressed, pickle.dumps(updated))]
                )

    return blocks.mapInArrow(update_partition, from_arrow_schema(_BLOCKS_SCHEMA))


def _one_pass(
    blocks: DataFrame,
    states: Mapping[FitKey, bytes],
    examples: TrainingSet,
    tasks: int,
    decode: Callable[[Any], Any],
) -> list[tuple[FitKey, bool, bytes]]:
    """Advance every fit by one step and return its key, done flag and serialized state.

    Partial sums are aggregated on the driver when there are few of them, and on the executors otherwise.
    """
    sc = blocks.sparkSession.sparkContext
    broadcast_states = sc.broadcast(states)
    num_senders = min(examples.blocks // examples.run, tasks)

    def repartition_and_sort(
        sums: DataFrame, num_groups: int, *keys: Column | str
    ) -> DataFrame:
        num_partitions = min(num_groups, sc.defaultParallelism)
        return sums.repartition(num_partitions, *keys).sortWithinPartitions(
            "fold", "slot", "sender"
        )

    try:
        sums = blocks.mapInArrow(
            partial(_compute_partial_sums, broadcast_states, decode),
            from_arrow_schema(_SUMS_SCHEMA),
        )
        for level in range(1, math.ceil(math.log(num_senders, FAN_IN))):
            grouped_df = repartition_and_sort(
                sums,
                num_senders * len(states),
                "fold",
                "slot",
                expr(f"sender div {FAN_IN**level}"),
            )
            sums = grouped_df.mapInArrow(
                partial(_combine_partial_sums, FAN_IN**level),
                from_arrow_schema(_SUMS_SCHEMA),
            )
        if examples.blocks * len(states) <= min(MAX_COLLECTED_BLOCKS, FAN_IN):
            new_states = list(_advance_solvers(states, sorted(sums.collect())))
        else:
            by_fit_df = repartition_and_sort(sums, len(states), "fold", "slot")
            new_states = by_fit_df.mapInArrow(
                partial(_advance_solvers_in_task, broadcast_states),
                from_arrow_schema(_STATES_SCHEMA),
            ).collect()
    finally:
        broadcast_states.destroy()
    if len(new_states) < len(states):
        raise ValueError("A fold has no training rows")
    return [(FitKey(fold, slot), done, state) for fold, slot, done, state in new_states]


def _compute_partial_sums(
    shared: Broadcast, decode: Callable[[Any], Any], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Python workers run garbage collection after every task. Excluding imported libraries halves a short pass's time.
    if not gc.get_freeze_count():
        gc.freeze()
    partition_id = TaskContext.get().partitionId()
    for _, solvers, fold_blocks in _iter_active_folds(batches, shared.value):
        sums, solver_list = defaultdict(np.float64), list(solvers.values())
        for _, cached_block, row_states in fold_blocks:
            block = cached_block._replace(features=decode(cached_block.features))
            for fit_key, block_sums in zip(
                solvers,
                solver_list[0].measure_all(
                    solver_list, block, list(map(row_states.get, solvers))
                ),
            ):
                sums[fit_key] += block_sums
        yield _to_record_batch(
            _SUMS_SCHEMA,
            (
                (*fit_key, partition_id, _pack_sparse(fit_sums))
                for fit_key, fit_sums in sums.items()
            ),
        )


def _combine_partial_sums(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key, partial_sums in groupby(
        iter_rows(batches), lambda row: (*row[:2], row[2] // span * span)
    ):
        yield _to_record_batch(
            _SUMS_SCHEMA, [(*key, _pack_sparse(_total(partial_sums)))]
        )


def _advance_solvers(
    states: Mapping[FitKey, bytes], sums: Iterable[tuple]
) -> Iterator[tuple]:
    """Advance each solver by one step. `sums` must be sorted by fit and sender to keep rounding deterministic."""
    for fit_key, partial_sums in groupby(sums, itemgetter(0, 1)):
        solver = pickle.loads(states[fit_key])
        solver.advance(_total(partial_sums))
        yield *fit_key, bool(solver.done), pickle.dumps(solver)


def _advance_solvers_in_task(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _to_record_batch(
        _STATES_SCHEMA, _advance_solvers(shared.value, iter_rows(batches))
    )


def _pack_sparse(sums: np.ndarray) -> bytes:
    """Serialize only the nonzero sums, since most histogram bins are empty. Use float32 where it is lossless."""
    values = sums.compress(nonzero_mask := sums != 0)
    with np.errstate(over="ignore"):
        compact_values = values.astype(np.float32)
    lossy_indices = np.flatnonzero(compact_values != values)
    if 4 * len(lossy_indices) > len(values):
        compact_values = values
        lossy_indices = lossy_indices[:0]
    return pickle.dumps(
        (
            len(sums),
            np.packbits(nonzero_mask),
            compact_values,
            lossy_indices,
            values[lossy_indices],
        )
    )


def _total(partial_sums: Iterable[tuple]) -> np.ndarray:
    total = None
    for *_, payload in partial_sums:
        size, nonzero_bitmap, compact_values, lossy_indices, exact_values = (
            pickle.loads(payload)
        )
        values = compact_values.astype(float)
        values[lossy_indices] = exact_values
        total = np.zeros(size) if total is None else total
        total[np.flatnonzero(np.unpackbits(nonzero_bitmap).view(bool))] += values
    return total


class EarlyStopping:
    """Detects when the loss has not improved by more than `tolerance` for `patience` consecutive steps."""

    def __init__(self, patience: int, tolerance: float):
        self.steps, self.tolerance = patience, tolerance
        self.best, self.waited = np.inf, 0

    def is_over(self, loss: float) -> bool:
        self.waited = 0 if loss < self.best - self.tolerance else self.waited + 1
        self.best = min(self.best, loss)
        return self.waited >= self.steps
