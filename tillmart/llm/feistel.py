"""A keyed permutation of ``range(size)`` for any size, as a Spark expression with no lookup table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    lit,
    raise_error,
    when,
    xxhash64,
)

_ROUNDS = 8
# Cycle-walking runs as two nested loops of this many iterations, skipping the rest once in range.
# Over half of the domain is in range, so the probability of needing more steps is below 2 ** -144.
_LEGS = 12

type _Move = Callable[[Column], Column]


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the minimum number of bits needed to represent ``size`` values.

    Out-of-range results are permuted again until they are in range. This cycle-walking keeps the
    mapping bijective.
    """

    size: int
    key: int

    def forward(self, index: Column) -> Column:
        """Map each index to its permuted position. Null or out-of-range input fails the job."""
        return self._walk(index, list(range(_ROUNDS)))

    def backward(self, position: Column) -> Column:
        """Map each permuted position back to its original index."""
        return self._walk(position, list(reversed(range(_ROUNDS))))

    def _walk(self, index: Column, rounds: list[int]) -> Column:
        n_bits = (self.size - 1).bit_length()
        full_mask, low_mask = (
            lit((1 << width) - 1).cast("long") for width in (n_bits, n_bits // 2)
        )

        def apply_round(value: Column, round_index: Column) -> Column:
            fixed_mask = when(round_index % 2 == 0, low_mask).otherwise(
                full_mask - low_mask
            )
            round_hash = xxhash64(
                lit(self.key).cast("long"), round_index, value.bitwiseAND(fixed_mask)
            )
            return value.bitwiseXOR(round_hash.bitwiseAND(full_mask - fixed_mask))

        def apply_network(value: Column) -> Column:
            return aggregate(lit(rounds), value, apply_round)

        run_inner_loop = partial(self._until_in_range, apply_network)
        initial_value = apply_network(self._checked(index.cast("long")))
        return self._until_in_range(run_inner_loop, initial_value, finish=self._checked)

    def _until_in_range(
        self, step_fn: _Move, initial_value: Column, finish: _Move | None = None
    ) -> Column:
        def step_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(step_fn(value))

        return aggregate(
            array_repeat(lit(0), _LEGS), initial_value, step_if_out_of_range, finish
        )

    def _checked(self, value: Column) -> Column:
        range_error = raise_error(
            f"Only the numbers from 0 to {self.size - 1} can be permuted"
        )
        return when(value.between(0, self.size - 1), value).otherwise(range_error)
