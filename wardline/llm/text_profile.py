"""Lazily computed structural metrics for a single text."""

import string
from collections import Counter
from functools import cached_property

import numpy as np

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
# UTF-8 encodes each non-ASCII character as one leading byte followed by continuation bytes.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LEADING_BYTES = bytes(range(0xC0, 0x100))
_REPEAT_WINDOW = 3


class TextProfile:
    """Metrics for a UTF-8 text. All metrics are counts and are 0 for an empty text."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @property
    def n_lines(self) -> int:
        return len(self.lines)

    @property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.text) - self.count_of(_WHITE_SPACE + _CONTINUATION_BYTES)

    @property
    def n_symbols(self) -> int:
        return self.count_of(_SYMBOLS)

    @property
    def n_letters(self) -> int:
        """Number of ASCII letters plus all non-ASCII characters."""
        return self.count_of(string.ascii_letters.encode() + _LEADING_BYTES)

    @property
    def n_capitals(self) -> int:
        return self.count_of(string.ascii_uppercase.encode())

    @property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated word trigrams, including first occurrences."""
        ngrams = list(zip(*(self.words[start:] for start in range(_REPEAT_WINDOW))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
        return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))))

    def count_of(self, byte_values: bytes) -> int:
        """Count the bytes in the text that appear in ``byte_values``."""
        return int(self._byte_counts[np.frombuffer(byte_values, np.uint8)].sum())

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        return np.bincount(np.frombuffer(self.text, np.uint8), minlength=256)
