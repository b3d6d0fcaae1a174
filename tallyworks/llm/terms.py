"""Extract term features from text.

A text's terms are its lower-cased words (`idiot`) and their prefixes of 3 to 8 letters (`idi-`). A term that repeats,
and occurs at least once per 128 words on average, also yields a dense variant (`idi-+`). This distinguishes sustained
use from an incidental occurrence in a long text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    build_list_array,
    bounds_to_segment_ids,
    map_text_slices,
    split_words,
)

_STEM_LENGTHS = range(3, 9)
_DENSE_WORDS = 128


def extract_terms(
    texts: pa.Array, vocabulary: Sequence[str] | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms and the distinct (text, term) index pairs as two arrays, sorted by text.

    If `vocabulary` is given, only its terms are matched, and term indices refer to positions in it.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    forms, word_ids, form_ids = _extract_word_forms(words.vocabulary)
    extracted_terms = _with_dense_variants(forms)
    terms = extracted_terms if vocabulary is None else pa.array(vocabulary, pa.string())
    return terms, *_build_text_term_pairs(
        words,
        word_ids,
        form_ids,
        pc.index_in(extracted_terms, terms).fill_null(-1).to_numpy(),
    )


def extract_hashed_terms(
    texts: pa.Array, key_filter: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms, their 64-bit hash keys, and the (text, term) index pairs as in `extract_terms`.

    If a `key_filter` bitmap is given, pairs are limited to the keys whose bit is set. The low six bits of a key select
    the bit, and the remaining bits select the array element.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    forms, word_ids, form_ids = _extract_word_forms(words.vocabulary)
    form_bytes = forms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    plain_keys = np.fromiter(
        map(xxhash.xxh3_64_intdigest, form_bytes), np.uint64, len(forms)
    ).view(np.int64)
    keys = np.concatenate([plain_keys, ~plain_keys])
    passes_filter = (
        True
        if key_filter is None
        else key_filter[(keys >> 6) % len(key_filter)] >> (keys & 63) & 1
    )
    return (
        _with_dense_variants(forms),
        keys,
        *_build_text_term_pairs(
            words, word_ids, form_ids, np.where(passes_filter, np.arange(len(keys)), -1)
        ),
    )


def term_indices(text_col: str, terms: Sequence[str]) -> Column:
    """Return an array column with the sorted indices of the `terms` that occur in each text."""

    def find_indices(texts: pa.Array) -> pa.Array:
        text_ids, term_ids = extract_terms(texts, terms)[1:]
        return build_list_array(term_ids.astype(np.int32), text_ids, len(texts))

    return F.sort_array(map_text_slices(text_col, "array<int>", find_indices))


def _build_text_term_pairs(
    words: TokenizedTexts,
    word_ids: np.ndarray,
    form_ids: np.ndarray,
    term_id_lookup: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, term) index pairs.

    `term_id_lookup` lists the ids of the plain terms, followed by those of the dense variants. -1 excludes a term.
    """
    plain_ids, dense_ids = term_id_lookup.reshape(2, len(term_id_lookup) // 2)
    is_included = (np.maximum(plain_ids, dense_ids) >= 0)[form_ids]
    forms_per_token = build_list_array(
        form_ids[is_included], word_ids[is_included], len(words.vocabulary)
    ).take(words.codes)
    packed_pairs = (
        np.repeat(
            bounds_to_segment_ids(words.bounds) << 32, forms_per_token.value_lengths()
        )
        | forms_per_token.flatten().to_numpy()
    )
    pairs, counts = np.unique(packed_pairs, return_counts=True)
    text_ids = pairs >> 32
    form_ids = pairs & 0xFFFFFFFF
    is_dense = (counts > 1) & (counts * _DENSE_WORDS >= np.diff(words.bounds)[text_ids])
    term_ids = np.column_stack(
        [plain_ids[form_ids], np.where(is_dense, dense_ids[form_ids], -1)]
    ).ravel()
    return np.repeat(text_ids, 2)[term_ids >= 0], term_ids[term_ids >= 0]


def _with_dense_variants(forms: pa.Array) -> pa.Array:
    return pa.concat_arrays([forms, pc.binary_join_element_wise(forms, "+", "")])


def _extract_word_forms(
    vocabulary: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lower-cased words and stems, and (word, form) index pairs as two arrays, sorted by word."""
    lowercased = pc.utf8_lower(vocabulary.cast(pa.string()))
    lengths = pc.utf8_length(lowercased).to_numpy()
    stem_word_ids = [np.flatnonzero(lengths > length) for length in _STEM_LENGTHS]
    stems = [
        pc.utf8_replace_slice(lowercased.take(word_ids), length, 2**31, "-")
        for word_ids, length in zip(stem_word_ids, _STEM_LENGTHS)
    ]
    forms = pa.concat_arrays([lowercased, *stems]).dictionary_encode()
    word_ids = np.concatenate([np.arange(len(lowercased)), *stem_word_ids])
    sort_order = np.argsort(word_ids, kind="stable")
    return forms.dictionary, word_ids[sort_order], forms.indices.to_numpy()[sort_order]
