"""A keyed permutation of mixed-radix numbers: an alternating Feistel network as one expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

NUM_ROUNDS = 10


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def permute(
    digits: Column, radices: Column, secret: Column, inverse: bool = False
) -> Column:
    """Encrypt `digits` within the same `radices`; `inverse` decrypts them given the same `secret`.

    The digits at even and odd indices form the network's two halves. Each round computes the SHA-384
    of the secret, the round number and one half, and adds offsets derived from it to the other half.
    """
    rounds = list(range(NUM_ROUNDS))

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != round_index % 2)
        message = concat_ws("|", secret, round_index, fixed_half.cast("array<string>"))

        def shift_digit(digit: Column, index: Column, digest: Column) -> Column:
            offset = pmod(xxhash64(digest, index), radices[index])
            shifted = pmod(
                digit - offset if inverse else digit + offset, radices[index]
            )
            return when(index % 2 == round_index % 2, shifted.cast("int")).otherwise(
                digit
            )

        return let(
            sha2(message, 384),
            lambda digest: transform(
                state, lambda digit, index: shift_digit(digit, index, digest)
            ),
        )

    return aggregate(
        lit(rounds[::-1] if inverse else rounds), digits.cast("array<int>"), apply_round
    )
