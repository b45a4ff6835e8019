"""Tokenization and word shape feature extraction over a context window.

A token is a run of letters and digits, or any other single non-whitespace character. Its shape is that character, or
for a word, its character classes (uppercase, lowercase, digit) and length bucket. Each line forms one token sequence.
"""

import string
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rankfolio.llm.batches import sizes_to_offsets
from rankfolio.llm.crf import Sequences

# Small closed classes of words that introduce PII or connect its parts. Each class is treated as a separate shape.
CUE_WORDS = (
    "mr mrs ms miss dr prof herr frau mme sra",
    "dear hi hello regards sincerely signed",
    "name named surname",
    "street st road rd avenue ave lane drive blvd boulevard",
    "phone tel telephone mobile fax call",
    "born birth dob birthday",
    "ssn security",
    "iban account",
    "january february march april may june july august september october november december",
    "at",
    "dot",
)

_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_MARK = 8
_LINE_END = 16
_WORD_CHAR_MASK = _SMALL | _CAPITAL | _DIGIT
# The lookup table covers alphabets and symbols up to this code point. Higher ones are treated as caseless letters.
_MAX_LOOKUP_CODE_POINT = 0x3041
# Lower bounds of the length buckets for alphabetic words and for tokens containing digits.
_WORD_LENGTH_BUCKETS = (1, 2, 3, 4)
_NUMBER_LENGTH_BUCKETS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15, 35)
# Relative token positions whose shapes are used as unigram and pairwise features.
_CONTEXT_RADIUS = 3
_CONTEXT_OFFSET_PAIRS = ((-2, 0), (-1, 0), (0, 1), (0, 2), (-2, -1))


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_END if character == "\n" else 0
    if character.isdecimal():
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _SMALL
    return _MARK


def _word_shape(flags: int, is_capitalized: int, length: int) -> str:
    bucket = sum(
        length >= bound
        for bound in (
            _NUMBER_LENGTH_BUCKETS if flags & _DIGIT else _WORD_LENGTH_BUCKETS
        )
    )
    if flags & _DIGIT and flags != _DIGIT:
        return (
            f"{'code' if is_capitalized and not flags & _SMALL else 'jumble'} {bucket}"
        )
    return f"{'title' if is_capitalized and flags & _SMALL else flags} {bucket}"


def _cue_key(word: str) -> int:
    return int.from_bytes(word[:8].encode(), "little")


_CHAR_CLASS_TABLE = np.array(
    [
        _classify_character(chr(code_point))
        for code_point in range(_MAX_LOOKUP_CODE_POINT + 1)
    ],
    np.uint8,
)
# Shape 0 is padding outside a line, followed by non-ASCII symbols, ASCII punctuation, words and cue words.
_PUNCTUATION_SHAPES = np.array(
    [2 + string.punctuation.find(chr(code_point)) for code_point in range(256)]
)
_WORD_SHAPE_DIMS = (_WORD_CHAR_MASK + 1, 2, _NUMBER_LENGTH_BUCKETS[-1] + 1)
_WORD_SHAPE_NAMES = [_word_shape(*index) for index in np.ndindex(_WORD_SHAPE_DIMS)]
_WORD_SHAPES = (
    _PUNCTUATION_SHAPES.max()
    + 1
    + np.unique(_WORD_SHAPE_NAMES, return_inverse=True)[1].reshape(_WORD_SHAPE_DIMS)
)
_CUES = sorted(
    (_cue_key(word), class_id)
    for class_id, words in enumerate(CUE_WORDS)
    for word in words.split()
)
_CUE_KEYS = np.array([key for key, _ in _CUES], np.uint64)
# Each cue word class has three shapes: lowercase, uppercase and mixed case.
_CUE_SHAPE_OFFSETS = _WORD_SHAPES.max() + 3 * np.array(
    [class_id for _, class_id in _CUES]
)
_N_SHAPES = int(_CUE_SHAPE_OFFSETS.max()) + 4
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_LOWERCASE_MASK = np.uint64(_cue_key(" " * 8))

_TEMPLATE_OFFSETS = sizes_to_offsets(
    [2 * _N_SHAPES] * (2 * _CONTEXT_RADIUS + 1)
    + [_N_SHAPES**2] * len(_CONTEXT_OFFSET_PAIRS)
)
N_FEATURES = int(_TEMPLATE_OFFSETS[-1])


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts. All offsets are in code points, relative to the newline-joined texts."""

    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    sequences: Sequences


def _compute_shape_ids(
    code_points: np.ndarray,
    char_classes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    flags: np.ndarray,
) -> np.ndarray:
    char_bytes = np.concatenate(
        [np.minimum(code_points, 255).astype(np.uint8), np.zeros(8, np.uint8)]
    )
    lengths = ends - starts
    word_flags = flags & _WORD_CHAR_MASK
    word_shapes = _WORD_SHAPES[
        word_flags,
        (char_classes[starts] == _CAPITAL).view(np.uint8),
        np.minimum(lengths, _NUMBER_LENGTH_BUCKETS[-1]),
    ]
    shapes = np.where(word_flags, word_shapes, _PUNCTUATION_SHAPES[char_bytes[starts]])

    byte_windows = np.ndarray(len(code_points), "<u8", char_bytes, strides=(1,))
    keys = (byte_windows[starts] | _LOWERCASE_MASK) & _PREFIX_BYTE_MASKS[
        np.minimum(lengths, 8)
    ]
    key_indices = np.minimum(np.searchsorted(_CUE_KEYS, keys), len(_CUE_KEYS) - 1)
    cue_positions = np.flatnonzero(
        (_CUE_KEYS[key_indices] == keys) & (word_flags < _DIGIT)
    )
    shapes[cue_positions] = (
        _CUE_SHAPE_OFFSETS[key_indices[cue_positions]] + word_flags[cue_positions]
    )
    return shapes


def _features(
    shapes: np.ndarray, no_space_before: np.ndarray, line_offsets: np.ndarray
) -> np.ndarray:
    """Return feature ids, one row per feature template. Lines are padded so that no feature crosses a line boundary."""
    positions = np.arange(len(shapes)) + _CONTEXT_RADIUS * np.repeat(
        np.arange(len(line_offsets) - 1), np.diff(line_offsets)
    )
    padded = np.zeros(len(shapes) + _CONTEXT_RADIUS * (len(line_offsets) + 1), np.int32)
    padded[positions + _CONTEXT_RADIUS] = 2 * shapes + no_space_before
    context = {
        offset: padded[_CONTEXT_RADIUS + offset :][positions]
        for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
    }
    pairs = [
        (context[left] >> 1) * _N_SHAPES + (context[right] >> 1)
        for left, right in _CONTEXT_OFFSET_PAIRS
    ]
    return np.stack([*context.values(), *pairs]) + _TEMPLATE_OFFSETS[:-1, None].astype(
        np.int32
    )


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize complete texts and compute each token's feature ids, in the range ``[0, N_FEATURES)``."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    char_classes = _CHAR_CLASS_TABLE.take(code_points, mode="clip")
    in_word = (char_classes & _WORD_CHAR_MASK) > 0
    is_symbol = char_classes == _MARK
    starts = np.flatnonzero(is_symbol | (in_word & ~np.roll(in_word, 1)))
    ends = np.flatnonzero(is_symbol | (in_word & ~np.roll(in_word, -1))) + 1
    # A token's character class flags include its trailing whitespace, so they also show whether it ends a line.
    flags = np.bitwise_or.reduceat(char_classes, starts)
    line_offsets = np.concatenate([[0], np.flatnonzero(flags & _LINE_END) + 1])
    features = _features(
        _compute_shape_ids(code_points, char_classes, starts, ends, flags),
        starts == np.roll(ends, 1),
        line_offsets,
    )
    return Tokens(
        starts,
        ends,
        sizes_to_offsets([len(text) + 1 for text in texts]),
        Sequences(features, line_offsets),
    )
