"""Word hashing over whole texts with numpy.

A text becomes one byte array, separator bytes split it into words, and every
word gets a 64-bit hash from one running sum over the bytes, so no Python code
runs per word. Equal words get equal hashes at any position and in any text.
"""

from __future__ import annotations

import numpy as np

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

# Kinds of bytes: 0 stands between words, all others in them. A word is also cut between kinds 1 and 2.
#: Words that end at white space: blank and the control characters 9 to 13.
NOT_SPACE = np.full(256, 3, np.uint8)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = 0
#: Words of ASCII letters and digits and of every character beyond ASCII.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 3
#: White space ends a word, and so does a change between ASCII letters and ASCII punctuation other than the apostrophe.
PARTS = NOT_SPACE.copy()
PARTS[[*range(65, 91), *range(97, 123)]] = 1
PARTS[[x for x in range(33, 127) if not chr(x).isalnum() and chr(x) != "'"]] = 2

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(1 << max(12, (n - 1).bit_length()), base, np.uint64)
        have[0] = 1
        _powers[int(base)] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: str | None, alphabet: np.ndarray = NOT_SPACE) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The text's UTF-8 bytes and each word's first byte, end and hash.

    ``alphabet`` gives the kind of every byte; A-Z count as
    a-z. Null reads as an empty text, which has no words.
    """
    encoded = (text or "").encode("utf-8", "surrogatepass")
    raw = np.frombuffer(encoded, np.uint8)
    kind = np.zeros(len(raw) + 2, np.uint8)
    kind[1:-1] = alphabet[raw]
    inside = kind > 0
    cut = (inside[1:] != inside[:-1]) | (kind[1:] + kind[:-1] == 3)
    start, end = np.flatnonzero(cut[:-1] & inside[1:-1]), np.flatnonzero(cut[1:] & inside[1:-1]) + 1
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_FOLD[raw]] * _power(_STEP, len(raw)), out=total[1:])
    return encoded, start, end, mix((total[end] - total[start]) * _power(_BACK, len(raw) + 1)[start])


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A text with fewer words, but not none, has its whole word sequence as its
    one shingle; a text without words has the empty set.
    """
    found = words(text)[3]
    if not len(found):
        return found
    width = min(len(found), width)
    n = len(found) - width + 1
    run = np.full(n, width, np.uint64)
    for k in range(width):
        run = run * np.uint64(0xD6E8FEB86659FD93) + found[k : k + n]
    run = mix(run)
    run.sort()
    return run[np.concatenate(([True], run[1:] != run[:-1]))]
