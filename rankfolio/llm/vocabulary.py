"""Byte-level BPE vocabularies, loaded from the JSON files of the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

NO_RANK = -1
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes that map to their own code point in token strings. The rest map, in order, to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE tokenizer stored as flat arrays, about 1 MB in total.

    Attributes:
        spellings: The byte sequence of each token id.
        byte_ids: The token id of each single byte.
        pair_keys: The mergeable token id pairs, packed as ``left << 32 | right`` and sorted ascending.
        pair_ranks: The merge rank of each pair; lower ranks merge first.
        merged_ids: The token id produced by each merge, indexed by rank.
        special_ids: The ids of special tokens, which are matched whole before any other tokenization.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[str, int]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token id pair, or ``NO_RANK`` if the pair does not merge."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pair_keys[:-1].searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_RANK
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(model.get, model_options))
        and not any(
            " " in token["content"] or any(map(token.get, token_options))
            for token in config["added_tokens"]
        )
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` under ``$TOKENIZER_DIR``.

    The file is read only on the driver. Truncation, padding and post-processing settings are ignored. Any other
    option that would change the token ids raises a ``ValueError``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    nonprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(nonprintable_bytes)}
    vocab = config["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
        if token not in special_ids
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in special_ids.items()}

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    pair_keys = np.array(
        [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
    )
    sort_order = np.argsort(pair_keys)
    return Vocabulary(
        spellings=pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        ),
        byte_ids=np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        pair_keys=pair_keys[sort_order],
        pair_ranks=sort_order.astype(np.int32),
        merged_ids=np.array([vocab[left + right] for left, right in merges], np.int32),
        special_ids=special_ids,
    )
