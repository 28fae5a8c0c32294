"""Graph traversals on the block matrix, for the supersteps in which much of the graph is active.

The last row of a state flags the nodes that changed in the previous superstep. Only those nodes
send messages, and zeros are omitted from the shuffle. Every superstep still scans all blocks, so a
traversal with a long tail is handed over to the link index, with only the links that can still
affect the result.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linklex.graph.matrix import MatrixBlock, Superstep, LinkMatrix
from linklex.graph.propagation import STEPS_PER_SAVE
from linklex.scratch import Checkpoint

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A traversal that has not converged after this many supersteps is considered long-tailed.
STEPS_IN_BLOCKS = 48

# Greater than any of the random labels.
TOP_LABEL = 1 << 48


def propagate_until_converged(
    matrix: LinkMatrix,
    state: DataFrame,
    superstep: Superstep,
    max_steps: int | None = None,
) -> tuple[DataFrame, bool]:
    """Repeat ``superstep`` until no node changes or the step limit is reached.

    Convergence is checked at each checkpoint. Returns the final state and whether it converged.
    """
    checkpoint = Checkpoint()
    supersteps = [superstep] * STEPS_PER_SAVE
    for _ in range(0, max_steps or STEPS_IN_BLOCKS, STEPS_PER_SAVE):
        state = matrix.advance(
            state, supersteps, checkpoint, lambda _, rows: rows[-1], as_changes=True
        )
        if not checkpoint.metrics["total"]:
            return state, True
    return state, False


def max_label_step(backward: bool = False) -> Superstep:
    """Build a superstep in which each node takes the maximum of its own and its incoming labels."""

    def update(_: MatrixBlock, state: np.ndarray, incoming: np.ndarray) -> np.ndarray:
        return np.vstack([np.maximum(state[0], incoming), incoming > state[0]])

    return Superstep(send_news, update, backward=backward, combine=np.maximum)


def send_news(_: MatrixBlock, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Send the first state row for the nodes that just changed, and retain the full state."""
    return state[:1] * state[-1], state


def random_labels(block: MatrixBlock, seed: int = 0) -> np.ndarray:
    """Return a random positive label for each node, unique across the matrix."""
    num_blocks = len(block.bounds) - 1
    num_hubs = np.count_nonzero(block.is_hub)
    permutation = np.random.default_rng([seed, block.number]).permutation(
        len(block.nodes)
    )
    labels = permutation * (num_blocks + 1) + block.number
    labels[block.is_hub] = np.arange(num_hubs) * (num_blocks + 1) + num_blocks
    return labels + 1
