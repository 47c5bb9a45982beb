"""A keyed permutation over symbol sequences, implemented as a single column expression.

Each symbol has its own alphabet: the integers in ``[low, low + size)``. The symbols at even and odd
positions form the two halves of a Feistel network. Each round adds a keyed hash of one half to each
symbol of the other, modulo its alphabet size, as in Bellare, Rogaway and Spies, "The FFX Mode of
Operation for Format-Preserving Encryption" (2010). This is not a certified cipher mode.
"""

from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.llm.frames import let

ROUNDS = 12


def symbol(value: Column, low: Column | int, size: Column | int) -> Column:
    """Build a struct holding a value and the lower bound and size of its alphabet."""
    fields = {"value": value, "low": low, "size": size}
    return F.struct(
        *(F.lit(field).cast("int").alias(name) for name, field in fields.items())
    )


def permute(symbols: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Return the permuted values of a symbol array. Each ``tweak`` selects its own permutation."""
    secret = F.lit(sha256(key.encode()).hexdigest())

    def apply_round(values: Column, round_index: Column) -> Column:
        def is_active(index: Column) -> Column:
            return (index + round_index) % 2 == 0

        def shift_symbol(round_input: Column, value: Column, index: Column) -> Column:
            digest = F.sha2(
                F.concat_ws(":", secret, tweak, round_index, index, round_input), 256
            )
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            low = symbols[index]["low"]
            size = symbols[index]["size"]
            shifted = low + F.pmod(value - low + (-shift if inverse else shift), size)
            return F.when(is_active(index), shifted.cast("int")).otherwise(value)

        inactive_half = F.transform(
            values, lambda value, index: F.when(~is_active(index), value)
        )
        return let(
            F.array_join(inactive_half.cast("array<string>"), ",", ""),
            lambda round_input: F.transform(
                values, lambda value, index: shift_symbol(round_input, value, index)
            ),
        )

    round_indices = F.array(*map(F.lit, sorted(range(ROUNDS), reverse=inverse)))
    return F.aggregate(round_indices, symbols["value"].cast("array<int>"), apply_round)
