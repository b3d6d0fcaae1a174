"""Encode text as token ids using a `tokenizers` vocabulary file."""

import json
import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern for byte-level BPE.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_RUN_LENGTH = 20_000
_HAS_LONG_RUN = re.compile(
    rf"(?<!\S)\S{{{_LONG_RUN_LENGTH}}}|(?<!\s)\s{{{_LONG_RUN_LENGTH}}}"
)


class Encoder:
    """Tokenizes texts on executors. The vocabulary file is read on the driver and broadcast.

    `path` defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`. Each of `special_tokens` gets its own id. Plain
    byte-level BPE uses `tiktoken`, which produces the same ids six times as fast. Other vocabularies, and texts with
    very long words on which `tiktoken` is slow, fall back to `tokenizers`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        special_tokens: Sequence[str] = (),
    ):
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(list(special_tokens))
        self._shared = spark.sparkContext.broadcast(
            (tokenizer, _to_tiktoken_encoding(json.loads(tokenizer.to_str())))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets for one or more non-null texts. Adds no special tokens."""
        encoded = [self._encode_one(text) for text in texts.to_pylist()]
        return np.concatenate(encoded, dtype=ID_TYPE), np.cumsum(
            [0, *map(len, encoded)]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        tokenizer, fast_encoding = self._shared.value
        return (
            fast_encoding.decode(ids.tolist())
            if fast_encoding
            else tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        )

    def _encode_one(self, text: str) -> np.ndarray:
        tokenizer, fast_encoding = self._shared.value
        if (
            fast_encoding
            and text
            and not (len(text) >= _LONG_RUN_LENGTH and _HAS_LONG_RUN.search(text))
        ):
            return fast_encoding.encode_to_numpy(text, allowed_special="all")
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer to `tiktoken`. Return None unless it is a plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported_options):
        return None
    merge_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merge_ids != sorted(set(merge_ids)):
        return None

    # The file stores visible bytes as their Latin-1 characters, and all other bytes as code points from 256 upward.
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=256))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    regular_tokens = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in regular_tokens.items()
    }
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=_WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
