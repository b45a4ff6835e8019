"""Byte-level BPE encoding and decoding, using a pair occurrence index for merges.

Merging one word at a time needs a Python loop per word. Instead, each task concatenates the distinct words of a batch
and indexes every mergeable pair by rank. The merges that occur are applied in ascending rank order, each vectorized
over all of its positions, and only pairs adjacent to a merge are reindexed. No shuffle is needed.
"""

import heapq
import re
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from rankfolio.llm import batches
from rankfolio.llm.vocabulary import NO_RANK, Vocabulary

# Byte-level pre-tokenization pattern, with placeholders for letters (L), numbers (N) and whitespace (S).
_PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_NO_SYMBOL = -1
_POSITIONS_PER_CHUNK = 1 << 18

# Lists of token ids, stored as a flat id array and the list offsets.
IdLists = tuple[np.ndarray, np.ndarray]


class PairIndex:
    """Pre-tokens stored as linked lists of symbols, with the positions of all mergeable pairs indexed by rank.

    An extra sentinel position marks pre-token boundaries. Occurrence lists may hold stale positions whose pair has
    since changed; ``rank_at`` is used to filter them out.
    """

    def __init__(
        self, symbols: np.ndarray, pretoken_offsets: np.ndarray, vocabulary: Vocabulary
    ) -> None:
        sentinel = len(symbols)
        self.vocabulary = vocabulary
        self.symbols = np.append(symbols, np.int32(_NO_SYMBOL))
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after[pretoken_offsets - 1] = self.before[pretoken_offsets] = sentinel
        self.rank_at = np.full(sentinel + 1, NO_RANK, np.int32)
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, sentinel, _POSITIONS_PER_CHUNK):
            self._index(np.arange(start, min(start + _POSITIONS_PER_CHUNK, sentinel)))

    def merge_all(self) -> np.ndarray:
        """Apply all merges. Each token ends up at its first byte's position; other positions hold ``_NO_SYMBOL``."""
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            candidates = np.concatenate(self.occurrences.pop(rank), dtype=np.intp)
            valid_positions = candidates[self.rank_at[candidates] == rank]
            if len(valid_positions):
                self._merge(self._without_overlaps(valid_positions), rank)
        return self.symbols[:-1]

    def _index(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.rank_at[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != NO_RANK])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = batches.run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self.occurrences:
                heapq.heappush(self.active_ranks, rank)
            self.occurrences.setdefault(rank, []).append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        if self.symbols[positions[0]] != self.symbols[self.after[positions[0]]]:
            return positions
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        is_run_start = self.before[positions] != np.roll(positions, 1)
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.symbols[positions] = self.vocabulary.merged_ids[rank]
        self.symbols[right_positions] = _NO_SYMBOL
        self.rank_at[right_positions] = NO_RANK
        self.after[positions] = next_positions
        self.before[next_positions] = positions
        prev_positions = self.before[positions]
        self._index(
            np.concatenate(
                [positions, prev_positions[self.rank_at[prev_positions] != rank]]
            )
        )


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that follows a visible ASCII character. No pre-token spans such a boundary."""
    data, text_offsets = batches.flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), word_offsets.searchsorted(text_offsets)


def _build_pretokenizer(
    alphabet: set[str], special_tokens: list[str]
) -> Callable[[str], list[str]]:
    """Build a function that splits text over ``alphabet`` into special tokens and pre-tokens, which merges never cross.

    Regex engines classify recent Unicode characters differently, so the character classes come from ``tokenizers``.
    """
    pretokenize_str = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def get_char_class(example: str) -> set[str]:
        return {
            char
            for char in alphabet | {example}
            if len(pretokenize_str(example + char)) == 1
        }

    classes = {
        "L": get_char_class("a"),
        "N": get_char_class("0"),
        "S": get_char_class("\n"),
    }
    pretoken_re = re.compile(
        _PRETOKENIZE_PATTERN.format_map(
            {name: re.escape("".join(sorted(chars))) for name, chars in classes.items()}
        )
    )
    special_re = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))})"
    )

    def pretokenize(text: str) -> list[str]:
        parts = special_re.split(text)
        return [
            token
            for part in parts
            for token in (
                [part] if part in special_tokens else pretoken_re.findall(part)
            )
        ]

    return pretokenize if special_tokens else pretoken_re.findall


def _encode_pieces(pretokens: pa.Array, vocabulary: Vocabulary) -> IdLists:
    data, pretoken_offsets = batches.flatten_bytes(pretokens)
    symbols = PairIndex(
        vocabulary.byte_ids[data], pretoken_offsets, vocabulary
    ).merge_all()
    for token, token_id in vocabulary.special_ids.items():
        starts = pretoken_offsets[:-1][
            pc.equal(pretokens, token).to_numpy(zero_copy_only=False)
        ]
        symbols[starts[:, None] + np.arange(len(token.encode()))] = _NO_SYMBOL
        symbols[starts] = token_id
    token_starts = np.flatnonzero(symbols != _NO_SYMBOL)
    return symbols[token_starts], token_starts.searchsorted(pretoken_offsets)


def _gather_token_ids(
    parts: IdLists, indices: pa.Array, offsets: np.ndarray
) -> IdLists:
    """Gather the id lists in ``parts`` by ``indices`` and concatenate them into the groups delimited by ``offsets``.

    The lists are packed as binary values because copying bytes is faster than copying lists.
    """
    ids, part_offsets = parts
    buffers = [None, pa.py_buffer(part_offsets * ids.itemsize), pa.py_buffer(ids)]
    packed = pa.Array.from_buffers(pa.large_binary(), len(part_offsets) - 1, buffers)
    data, byte_offsets = batches.flatten_bytes(packed.take(indices))
    return data.view(ids.dtype), byte_offsets[offsets] // ids.itemsize


def _encode_words(words: list[str], vocabulary: Vocabulary) -> IdLists:
    all_words = "".join(words)
    pretokenize = _build_pretokenizer(
        set(all_words),
        [token for token in vocabulary.special_ids if token in all_words],
    )
    lists = pa.array(map(pretokenize, words), pa.list_(pa.string()), size=len(words))
    pretokens = lists.values.dictionary_encode()
    return _gather_token_ids(
        _encode_pieces(pretokens.dictionary, vocabulary),
        pretokens.indices,
        lists.offsets.to_numpy(),
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a batch of texts as lists of token ids."""
    words, text_offsets = _split_into_words(texts)
    word_token_ids = _encode_words(
        words.dictionary.to_numpy(zero_copy_only=False).tolist(), vocabulary
    )
    return batches.to_list_array(
        *_gather_token_ids(word_token_ids, words.indices, text_offsets)
    )


def decode_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode a batch of token id lists into texts."""
    ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocabulary.spellings))
    data, token_offsets = batches.flatten_bytes(
        vocabulary.spellings.take(pa.array(ids, mask=is_unknown))
    )
    text_offsets = token_offsets[
        batches.sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    return pa.array(
        [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        ],
        pa.string(),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, matching the ``tokenizers`` library with no special tokens added.

    Special tokens that appear in the text map to their ids. Null and empty texts produce an empty list. Rows are
    never truncated or deduplicated. Other columns pass through, and an existing ``token_ids`` column is replaced.
    Empty input produces empty output.
    """
    encode_batch = partial(encode_texts, vocabulary=vocabulary)
    return batches.with_batch_column(
        docs, "token_ids", "array<int>", encode_batch, batches.sanitized_text()
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    Other columns pass through, and an existing ``decoded`` column is replaced. Empty input produces empty output.
    """
    decode_batch = partial(decode_ids, vocabulary=vocabulary)
    return batches.with_batch_column(
        df, "decoded", "string", decode_batch, F.col("token_ids")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF, so each task needs one Python worker instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, decode_ids(ids, vocabulary)], ["ids", "text"]
        )

    return_type = "struct<ids: array<int>, text: string>"
    result_df = batches.with_batch_column(
        docs, "token_ids", return_type, encode_and_decode, batches.sanitized_text()
    )
    return result_df.withColumns(
        {"token_ids": F.col("token_ids.ids"), "decoded": F.col("token_ids.text")}
    )
