"""Keyed permutations of a range of integers (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from typing import NamedTuple, TypeVar

_Symbol = TypeVar("_Symbol")

_ROUNDS = 10


class Feistel(NamedTuple):
    """A Feistel network with keyed BLAKE2 as its round function. Set ``backwards`` for the inverse permutation."""

    key: bytes
    backwards: bool = False

    @classmethod
    def from_secret(cls, secret: str, backwards: bool = False) -> Feistel:
        if not secret:
            raise ValueError("The secret must not be empty")
        return cls(hashlib.blake2b(secret.encode()).digest(), backwards)

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute a value within ``[0, domain_size)``. Each domain size and tweak selects its own permutation."""
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hash = hashlib.blake2b(f"{tweak}|{domain_size}".encode(), key=self.key)

        def round_function(round_idx: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"|{round_idx}|{half}".encode())
            return int.from_bytes(
                hashlib.shake_256(state.digest()).digest(
                    modulus.bit_length() // 8 + 16
                ),
                "big",
            )

        # Cycle walking: the network permutes [0, modulus^2), so reapply it until the result is within the domain.
        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(_ROUNDS):
                if self.backwards:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            if (value := left * modulus + right) < domain_size:
                return value

    def permute_symbols(
        self,
        symbols: Sequence[_Symbol],
        alphabets: Sequence[Sequence[_Symbol]],
        tweak: str,
    ) -> list[_Symbol]:
        """Permute a sequence as one mixed-radix integer, so that each position keeps a symbol from its own alphabet."""
        encoded = 0
        for symbol, alphabet in zip(symbols, alphabets):
            encoded = encoded * len(alphabet) + alphabet.index(symbol)
        encoded = self.permute(encoded, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            encoded, symbol_idx = divmod(encoded, len(alphabet))
            permuted.append(alphabet[symbol_idx])
        return permuted[::-1]
