"""Candidate segment generation and segment-level feature hashing for the PII tagger."""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
from xxhash import xxh32_intdigest

from wardline.llm.pii_patterns import extract_digits, fits_a_byte, luhn_checksum
from wardline.llm.semi_markov import Segments

MAX_ENTITY_TOKENS = 8
FEATURE_BITS = 17

# Honorifics and salutations that precede a person's name.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sra", "Dear")

# Every entity type contains or follows one of these anchors, so lines without one are skipped.
ANCHOR_PATTERN = (
    rf"[0-9@]|[\[(]at[\])]| dot |\b(?:(?:{'|'.join(TITLES)})\.?|Name:|name is) [^a-z\s]"
)

_ANCHOR_RE = re.compile(ANCHOR_PATTERN, re.ASCII)
_TOKEN_RE = re.compile(
    r"(?:[0-9a-fA-F]{1,4}::?){2,7}[0-9a-fA-F]{1,4}\b|[\[(](?:at|dot)[\])]"
    r"|\+?\w++(?:[.@/%+'-]\w++)*+|\S"
)
_NUMBER_RE = re.compile(r"[0-9]+")
_OBFUSCATED_SEPARATOR_RE = re.compile(r"[\[(]?(?:at|dot)[\])]?")
_LINE_END = "\n"
# Longer tokens are truncated to a prefix and suffix to bound the feature cache's memory use.
_MAX_TOKEN_CHARS = 128
_STARTS_PER_BATCH = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _TokenFeatures(NamedTuple):
    """Token-level features: integers for a single token, or arrays for a token sequence."""

    word: int
    opening: int
    shape: int
    outline: int
    digits: int
    luhn_at_even: int
    luhn_at_odd: int
    large_numbers: int
    is_word: int
    is_anchor: int
    announces_name: int
    may_start: int
    may_end: int
    ends_line: int


class Candidates:
    """Tokenizes the lines that contain an anchor and generates candidate segments for scoring."""

    def __init__(self, text: str):
        offsets = [(0, 0)]
        token_features = [_extract_token_features(_LINE_END)]
        for start, stop in _anchored_lines(text):
            for match in _TOKEN_RE.finditer(text, start, stop):
                offsets.append(match.span())
                token_features.append(
                    _extract_token_features(_truncate_token(match[0]))
                )
            offsets.append((stop, stop))
            token_features.append(token_features[0])
        self._char_starts, self._char_ends = np.array(offsets).T
        self._tokens = _TokenFeatures(*np.array(token_features, np.uint32).T)
        word_indices = np.where(self._tokens.is_word, np.arange(len(offsets)), 0)
        self._last_word = np.maximum.accumulate(word_indices)

    def __iter__(self) -> Iterator[tuple[Segments, np.ndarray]]:
        """Yield bounded batches of segments, with one row of feature indices per segment."""
        for offset in range(1, len(self._char_starts), _STARTS_PER_BATCH):
            starts = offset + np.flatnonzero(
                self._tokens.may_start[offset : offset + _STARTS_PER_BATCH]
            )
            yield self._segments_from(starts)

    def characters(self, start: int, end: int) -> tuple[int, int]:
        """Convert the token range ``[start, end)`` to character offsets."""
        return int(self._char_starts[start]), int(self._char_ends[end - 1])

    def _segments_from(self, starts: np.ndarray) -> tuple[Segments, np.ndarray]:
        tokens = self._tokens
        window = np.minimum(
            starts[:, None] + np.arange(MAX_ENTITY_TOKENS), len(tokens.word) - 1
        )
        has_name_cue = (
            tokens.announces_name[starts - 1] | tokens.announces_name[starts - 2]
        )
        has_anchor = tokens.is_anchor[window].cumsum(axis=1) + has_name_cue[:, None] > 0
        is_single_line = tokens.ends_line[window].cumsum(axis=1) == 0
        rows, last_offset = np.nonzero(
            tokens.may_end[window] & has_anchor & is_single_line
        )
        start = starts[rows]
        end = starts[rows] + last_offset + 1

        def sum_by_segment(values: np.ndarray) -> np.ndarray:
            return values.cumsum(axis=1, dtype=np.uint64)[rows, last_offset]

        def hash_sequence(values: np.ndarray) -> np.ndarray:
            return sum_by_segment(_hash(values[window], np.arange(MAX_ENTITY_TOKENS)))

        shapes = hash_sequence(tokens.shape)
        outlines = hash_sequence(tokens.outline)
        n_digits = sum_by_segment(tokens.digits[window])
        # A token's checksum contribution depends on the parity of the digit count after it.
        is_odd = tokens.digits[window].cumsum(axis=1) % 2 == 1
        sums = tokens.luhn_at_odd[window], tokens.luhn_at_even[window]
        luhn = np.where(
            n_digits % 2,
            sum_by_segment(np.where(~is_odd, *sums)),
            sum_by_segment(np.where(is_odd, *sums)),
        )
        is_card = (luhn % 10 == 0) & (n_digits >= 14) & (n_digits <= 19)
        has_valid_octets = sum_by_segment(tokens.large_numbers[window]) == 0
        length_bucket = np.minimum(
            (self._char_ends[end - 1] - self._char_starts[start]) // 4, 12
        )
        prev_word = self._last_word[start - 1]
        second_prev_word = np.where(
            tokens.ends_line[prev_word], prev_word, self._last_word[prev_word - 1]
        )
        features = [
            (last_offset,),
            (shapes, is_card, has_valid_octets),
            (outlines,),
            (outlines, n_digits, is_card),
            (outlines, length_bucket),
            (outlines, has_valid_octets),
            (outlines, tokens.word[prev_word]),
            (is_card,),
            (np.minimum(n_digits, 20), is_card),
            (tokens.opening[start], tokens.outline[start]),
            (tokens.word[end - 1], tokens.outline[start]),
            (tokens.word[start - 1],),
            (tokens.word[prev_word],),
            (tokens.word[second_prev_word], tokens.word[prev_word]),
            (tokens.outline[start - 1], tokens.outline[start]),
            (tokens.outline[end - 1], tokens.outline[end]),
        ]
        hashes = [
            _hash(np.full(len(start), idx), *parts)
            for idx, parts in enumerate(features)
        ]
        return Segments(start, end), (
            np.column_stack(hashes) >> 64 - FEATURE_BITS
        ).astype(np.int32)


def _anchored_lines(text: str) -> Iterator[tuple[int, int]]:
    line_end = 0
    while anchor := _ANCHOR_RE.search(text, line_end):
        line_end = text.find(_LINE_END, anchor.end())
        line_end = len(text) if line_end < 0 else line_end
        yield text.rfind(_LINE_END, 0, anchor.start()) + 1, line_end


def _hash(*parts: np.ndarray) -> np.ndarray:
    state = np.ones(1, np.uint64)
    for part in parts:
        state = (state + part.astype(np.uint64)) * _HASH_MULTIPLIER
        state ^= state >> 29
    return state * _HASH_MULTIPLIER


def _truncate_token(token: str) -> str:
    half = _MAX_TOKEN_CHARS // 2
    return token if len(token) <= _MAX_TOKEN_CHARS else token[:half] + token[-half:]


@lru_cache(maxsize=1 << 16)
def _extract_token_features(token: str) -> _TokenFeatures:
    """Extract the features of a single token.

    ``shape`` run-length encodes its character classes; ``outline`` omits the run lengths.
    """
    runs = [
        (char_class, len(list(run)))
        for char_class, run in groupby(token, _character_class)
    ]
    outline = "".join(char_class for char_class, _ in runs)
    digits = extract_digits(token)
    shape = None
    if _OBFUSCATED_SEPARATOR_RE.fullmatch(token):
        outline = token
    elif "@" in token[1:]:
        outline = "mailbox" + "." * ("." in token.rpartition("@")[2])
    elif token.count(":") > 2:
        outline = "colons"
    elif "a" not in outline.lower():
        shape = str(runs)
    elif digits and len(runs) > 3:
        outline = "mixed" + "/" * ("/" in token) + "+" * (len(token) >= 20)
    return _TokenFeatures(
        word=xxh32_intdigest((outline if digits else token.lower()).encode()),
        opening=(
            xxh32_intdigest(token[:3].encode()) if digits and token[0].isalpha() else 0
        ),
        shape=xxh32_intdigest((shape or outline).encode()),
        outline=xxh32_intdigest(outline.encode()),
        digits=len(digits),
        luhn_at_even=luhn_checksum(digits),
        luhn_at_odd=luhn_checksum(digits + "0"),
        large_numbers=not all(map(fits_a_byte, _NUMBER_RE.findall(token))),
        is_word=token[0].isalpha() or token == _LINE_END,
        is_anchor=bool(digits) or "@" in token or token in ("dot", "[at]", "(at)"),
        announces_name=token in (*TITLES, "Name", "name"),
        may_start=token[-1].isalnum() or token == "(",
        may_end=token[-1].isalnum(),
        ends_line=token == _LINE_END,
    )


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else character
