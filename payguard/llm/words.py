"""64-bit hashes of words, for shingles and fingerprints."""

from __future__ import annotations

import numpy as np
import xxhash

from payguard.llm.memory import remembered

MAX_REMEMBERED = 250_000

# ASCII letters in lower case, digits, and all bytes of other characters stay; the rest separates words.
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in (ord(chr(b).lower()) if b < 128 else b for b in range(256)))


class _Known(dict):
    """Hashes of the words met early; later ones are hashed anew each time."""

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(word)
        if len(self) < MAX_REMEMBERED:
            self[word] = h
        return h


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").translate(_PLAIN).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(remembered("word hashes", _Known).__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))
