"""Executor-side text processing: size-bounded slicing of Arrow batches and vectorized word tokenization."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text `i` consists of the `vocabulary` entries `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a limit. Results are unaffected.

    Spark's default is 64 MB, and every running task holds several off-heap copies of a batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 3 * SLICE_BYTES)


def map_text_slices(
    text_col: Column | str, result_type: str, func: Callable[[pa.Array], Iterable[Any]]
) -> Column:
    """Apply `func` to slices of a text column in an Arrow UDF.

    `func` must return one value per text. Nulls are passed as empty strings.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def evaluate(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(text_slice), arrow_type)
            for _, text_slice in iter_text_slices(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(evaluate, data_type)(text_col)


def map_texts(
    text_col: Column | str, result_type: str, func: Callable[[str], Any]
) -> Column:
    """Apply `func` to each value of a text column. Nulls are passed as empty strings."""
    return map_text_slices(
        text_col, result_type, lambda texts: [func(text) for text in texts.to_pylist()]
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Split a batch at row boundaries into slices of about `slice_bytes`, yielding each slice's row range and texts."""
    texts = texts.fill_null("")
    slice_starts = np.flatnonzero(
        np.diff(get_utf8_buffers(texts)[1][:-1] // slice_bytes, prepend=-1)
    )
    for start, end in pairwise([*slice_starts.tolist(), len(texts)]):
        yield slice(start, end), texts[start:end]
    # Python workers are reused across tasks and would otherwise retain the peak memory allocated by any stage.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values and the `len(texts) + 1` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize each text on the ASCII `separators`."""
    data, text_offsets = get_utf8_buffers(pc.ascii_lower(texts))
    word_byte_table = bytes(code not in separators for code in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_offsets = np.flatnonzero(np.append(is_word_start[is_word_byte], True))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data[is_word_byte])]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
    )


def bounds_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of contiguous segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than `np.unique` on integers."""
    values = np.sort(values)
    is_first_occurrence = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first_occurrence[1:])
    return values[is_first_occurrence]


def build_list_array(
    values: np.ndarray, row_indices: np.ndarray, row_count: int
) -> pa.Array:
    """Group `values` into an Arrow array with one list per row. `row_indices` must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )
