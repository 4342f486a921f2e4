"""Keyed permutations over a domain of any size, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hmac
from collections.abc import Sequence
from dataclasses import dataclass, field
from math import isqrt, prod

PASSES = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Shifts values by ``step`` positions along a keyed cyclic permutation of their domain.

    As a result, no value maps to itself, and ``step=-1`` inverts ``step=1``. Each ``tweak`` selects
    an independent permutation.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)``."""
        position = self._walk(value, size, tweak, backwards=False)
        return self._walk((position + self.step) % size, size, tweak, backwards=True)

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a record as one mixed-radix integer, keeping each field within its domain."""
        encoded = 0
        for value, domain in zip(values, domains, strict=True):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.permute(encoded, prod(map(len, domains)), tweak)
        fields = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            fields.append(domain[index])
        return fields[::-1]

    def _walk(self, value: int, size: int, tweak: str, backwards: bool) -> int:
        """Cycle-walk the network over the enclosing square domain until the result is in range."""
        modulus = isqrt(size - 1) + 1

        def round_function(round_index: int, half: int) -> int:
            message = f"{tweak}/{size}/{round_index}/{half}".encode()
            return int.from_bytes(hmac.digest(self.key, message, "sha256"))

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(PASSES):
                if backwards:
                    left, right = (
                        right - round_function(PASSES - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value
