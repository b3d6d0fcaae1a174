"""Encode text as token ids using a BPE vocabulary that lower-cases, drops whitespace and has an end-of-word suffix.

Such a vocabulary encodes each whitespace-delimited run independently, so only the distinct runs in a batch need to be
encoded. Representing the end-of-word suffix as a space lets `tiktoken` apply the merges, several times as fast as
`tokenizers`. Runs on which the two libraries' Unicode tables might disagree fall back to `tokenizers`.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyworks.llm.batches import build_list_array, get_utf8_buffers
from tallyworks.llm.tokens import ID_TYPE, Encoder

WORD_VOCABULARY = "word_bpe_49k.json"

# The normalizers, pre-tokenizers and end-of-word suffix that a supported vocabulary must use.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_END = "</w>"

# Unicode ranges of long-established, non-combining characters whose lower case is a single character.
FAST_PATH_RANGES = {
    "ASCII": (0x21, 0x7E),
    "Latin, up to the dotted capital I": (0xA1, 0x12F),
    "Latin, after it": (0x131, 0x24F),
    "Greek, up to Rho": (0x391, 0x3A1),
    "Greek, from Sigma": (0x3A3, 0x3CE),
    "Cyrillic": (0x400, 0x45F),
    "dashes and quotes": (0x2010, 0x2027),
    "ideographic punctuation": (0x3001, 0x3003),
    "hiragana": (0x3041, 0x3096),
    "katakana": (0x30A1, 0x30FA),
    "Han": (0x4E00, 0x9FA5),
    "Hangul": (0xAC00, 0xD7A3),
}
_MAX_FAST_PATH_RUN_BYTES = 1000


def load_encoder(
    spark: SparkSession, path: str | None = None
) -> "Encoder | WordEncoder":
    """Load the fastest encoder for a `tokenizers` file. `path` defaults to `WORD_VOCABULARY` in `$TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    ranks = _to_token_ranks(json.loads(tokenizer.to_str()))
    return WordEncoder(spark, tokenizer, ranks) if ranks else Encoder(spark, path)


class WordEncoder:
    """Tokenizes texts on executors, producing the same ids as `tokenizer`. The vocabulary is broadcast."""

    def __init__(
        self, spark: SparkSession, tokenizer: Tokenizer, ranks: dict[bytes, int]
    ):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        fast_encoding = tiktoken.Encoding(
            "words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
        )
        special_patterns = [
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        fast_path_chars = "".join(
            f"{chr(first)}-{chr(last)}" for first, last in FAST_PATH_RANGES.values()
        )
        self._needs_care = "|".join([f"[^{fast_path_chars}]", *special_patterns])
        self._shared = spark.sparkContext.broadcast(
            (tokenizer, fast_encoding, token_lengths)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets for one or more non-null texts. Adds no special tokens."""
        runs_by_text = pc.ascii_split_whitespace(texts.cast(pa.string()))
        runs = runs_by_text.flatten().dictionary_encode()
        is_long = pc.greater(
            pc.binary_length(runs.dictionary), _MAX_FAST_PATH_RUN_BYTES
        )
        needs_fallback = pc.or_(
            is_long, pc.match_substring_regex(runs.dictionary, self._needs_care)
        )
        fast_runs = runs.dictionary.filter(pc.invert(needs_fallback))
        fallback_runs = runs.dictionary.filter(needs_fallback)
        encoded = pa.concat_arrays(
            [self._encode_quickly(fast_runs), self._encode_carefully(fallback_runs)]
        )

        encoded_indices = np.empty(len(encoded), np.int64)
        encoded_indices[
            np.argsort(needs_fallback.to_numpy(zero_copy_only=False), kind="stable")
        ] = np.arange(len(encoded))
        ids_by_run = encoded.take(encoded_indices[runs.indices.to_numpy()])
        return ids_by_run.flatten().to_numpy(), ids_by_run.offsets.to_numpy()[
            runs_by_text.offsets.to_numpy()
        ].astype(np.int64)

    def _encode_quickly(self, runs: pa.Array) -> pa.Array:
        _, fast_encoding, token_lengths = self._shared.value
        runs = pc.utf8_lower(runs)
        has_non_alpha = pc.invert(pc.utf8_is_alpha(runs))
        split_runs = pc.replace_substring_regex(
            runs.filter(has_non_alpha), _WORD_PATTERN, r"\0 "
        )
        data, offsets = get_utf8_buffers(
            pc.replace_with_mask(
                pc.binary_join_element_wise(runs, " ", ""), has_non_alpha, split_runs
            )
        )
        ids = (
            fast_encoding.encode_to_numpy(data.tobytes().decode())
            if len(data)
            else np.zeros(0, ID_TYPE)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(token_lengths[ids]), offsets, "right").astype(
                np.int32
            ),
            ids,
        )

    def _encode_carefully(self, runs: pa.Array) -> pa.Array:
        encoded = self._shared.value[0].encode(
            runs.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        return build_list_array(
            np.array(encoded.ids, ID_TYPE),
            np.array(encoded.word_ids, np.int64),
            len(runs),
        )


def _to_token_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks, with a space as the end-of-word suffix. Return None for an unsupported vocabulary."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    pipeline = (
        normalizer.get("normalizers"),
        pre_tokenizer.get("pretokenizers"),
        model.get("end_of_word_suffix"),
    )
    unsupported_options = [
        *map(model.get, ("dropout", "continuing_subword_prefix")),
        *(
            token["normalized"] or re.search(r"\s", token["content"])
            for token in added_tokens
        ),
    ]
    if pipeline != (_NORMALIZERS, _SPLITTERS, _WORD_END) or any(unsupported_options):
        return None
    merge_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    # All single-byte tokens, with and without the end-of-word suffix, must rank before every merge.
    if merge_ids != list(range(2 * 256, 2 * 256 + len(merge_ids))):
        return None

    # The file stores visible bytes as their Latin-1 characters, and all other bytes as code points from 256 upward.
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=256))
    regular_tokens = {
        token: rank
        for token, rank in model["vocab"].items()
        if rank < 2 * 256 + len(merge_ids)
    }
    return {
        token.replace(_WORD_END, " ").translate(byte_decoder).encode("latin-1"): rank
        for token, rank in regular_tokens.items()
    }
