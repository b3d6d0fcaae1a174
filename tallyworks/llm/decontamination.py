"""Find benchmark passages in training documents by winnowing (Schleimer et al., 2003), with built-in functions only.

Of every few consecutive word k-grams, the one with the smallest hash is kept as a fingerprint. Equal passages choose
the same one, so every shared window gives a shared fingerprint. A bitmap of the benchmark's fingerprints, whose size is
fixed, removes nearly all others before the join.

Each hit is then extended to the few whole windows around it, which are looked up among the benchmark's. Both joins
meet distinct keys, and items are named last, so a phrase that many documents and items share multiplies no rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.expressions import ascii_lower, bind, anti_join, split_non_empty
from tallyworks.operators.skew import join_lookup
from tallyworks.workspace import materialize_parquet

_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_POSITION_MASK = 2**31 - 1
_BITMAP_CELLS = 2**21


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Compare (`doc_id`, `text`) rows with (`item_id`, `text`) rows.

    Words are runs of letters, digits and non-ASCII characters, with A to Z in lower case. A document word is hit if
    it lies in an occurrence of `window` consecutive words of an item, or of a whole shorter item. `gram` is the length
    of the fingerprinted runs; it changes the cost, never the result.

    Returns per row: `doc_id`, `text_hash`, `n_words`, `spans` (merged ranges of hit words, from 0, end exclusive),
    `n_hit` and `item_ids` (distinct and sorted).

    A null or empty text has no words, on either side, and a very long one is searched whole. A repeated document row
    gives a repeated result, and `doc_id` may be null. An item with a null id hits words but is not listed. Other
    columns are ignored. With no items nothing is hit, and no documents give no rows.
    """
    gram = min(gram, window)
    items = benchmark.select("item_id", _split_words("text").alias("words")).distinct()
    items = materialize_parquet(
        items.withColumn("needed", F.least(F.size("words"), F.lit(window))), "items"
    ).filter("needed > 0")
    lengths = [row.needed for row in items.select("needed").distinct().collect()]
    schemes = _choose_winnowing_schemes(lengths, gram)
    index = _compute_fingerprints(items, schemes).filter(
        F.col("gram") == F.least("needed", F.lit(gram))
    )
    index = materialize_parquet(index.select("fingerprint").distinct(), "fingerprints")

    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    suspects = _filter_by_bitmap(
        _compute_fingerprints(
            docs.select(key, _split_words("text").alias("words")), schemes
        ),
        index,
        window,
    )
    suspects = materialize_parquet(suspects, "suspects")
    passages, holders = _index_passages(items)
    hits = join_lookup(
        suspects.filter("position IS NOT NULL"), index, ["fingerprint"], "left_semi"
    )
    windows = join_lookup(
        _extract_candidate_windows(hits, lengths, gram), passages, ["passage"], "inner"
    )
    found = _aggregate_hits(
        materialize_parquet(windows.drop("passage"), "shared-windows"), holders
    )

    rows = join_lookup(
        suspects.filter("position IS NULL").select("key", "n_words"), found, ["key"]
    )
    rows = rows.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return rows.select("key.*", "n_words", "spans", n_hit.alias("n_hit"), "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The rows of `docs`, unchanged, in which `find_overlaps` hits no word."""
    contaminated = find_overlaps(docs, benchmark, window).filter("n_hit > 0")
    return anti_join(
        docs,
        contaminated,
        {"doc_id": docs["doc_id"], "text_hash": F.xxhash64(docs["text"])},
    )


def winnow(words: Column, gram: int, guarantee: int) -> Column:
    """The positions, from 0, of the `gram`-word runs with the smallest hash in each stretch of `guarantee` words.

    A run's position fills the low bits of its hash, so the minimum tells where it lies and ties go to the left.
    """

    def ranked(position: Column, *hashes: Column) -> Column:
        return F.xxhash64(*hashes).bitwiseAND(~_POSITION_MASK).bitwiseOR(position)

    runs = _map_sliding_windows(
        F.transform(words, lambda word: F.xxhash64(word)), gram, ranked
    )
    minima = (
        _map_sliding_windows(
            runs, guarantee - gram + 1, lambda _, *ranks: F.least(*ranks)
        )
        if guarantee > gram
        else runs
    )
    return F.transform(
        F.array_distinct(minima),
        lambda rank: rank.bitwiseAND(_POSITION_MASK).cast("int"),
    )


def _map_sliding_windows(
    array: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """`combine(position, *elements)` for every `width` consecutive elements."""

    def windows(elements: Column) -> Column:
        firsts = F.slice(
            elements, 1, F.greatest(F.size(elements) - width + 1, F.lit(0))
        )
        return F.transform(
            firsts,
            lambda first, i: combine(
                i, first, *[elements[i + j] for j in range(1, width)]
            ),
        )

    return bind(array, windows)


def _split_words(text: str) -> Column:
    return split_non_empty(ascii_lower(F.col(text)), _SEPARATOR)


def _choose_winnowing_schemes(
    needed: Sequence[int], gram: int
) -> list[tuple[int, int]]:
    """(gram, guarantee) pairs that find passages of all `needed` lengths. Those below `gram` are sought whole."""
    longer = [length for length in needed if length >= gram]
    return [(length, length) for length in sorted(needed) if length < gram] + (
        [(gram, min(longer))] if longer else []
    )


def _compute_fingerprints(
    texts: DataFrame, schemes: Sequence[tuple[int, int]]
) -> DataFrame:
    """A row per `fingerprint` of `words`, with its `position` and `gram`, and for each text one without a position."""

    def picks(gram: int, guarantee: int) -> Column:
        positions = winnow(F.col("words"), gram, guarantee)
        return F.transform(
            positions,
            lambda at: F.struct(at.alias("position"), F.lit(gram).alias("gram")),
        )

    blank = F.array(
        F.struct(F.lit(None).cast("int").alias("position"), F.lit(0).alias("gram"))
    )
    picked = texts.withColumn(
        "picks", F.concat(blank, *[picks(*scheme) for scheme in schemes])
    )
    fingerprint = F.xxhash64(F.slice("words", F.col("position") + 1, F.col("gram")))
    return picked.select(*texts.columns, F.inline_outer("picks")).withColumn(
        "fingerprint", fingerprint
    )


def _filter_by_bitmap(
    fingerprints: DataFrame, index: DataFrame, window: int
) -> DataFrame:
    """Keep the rows without a position, and the fingerprints whose bit the index sets.

    Of a text's words, only the `context` that a window with the fingerprint can cover stays. It begins at `first`.
    """
    cell = F.pmod(F.shiftright("fingerprint", 6), F.lit(_BITMAP_CELLS)).alias("cell")
    bit = F.expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap = index.groupBy(cell).agg(F.bit_or(bit).alias("bits"))
    first = F.greatest(F.col("position") + F.col("gram") - window, F.lit(0))
    return (
        fingerprints.select("*", cell)
        .join(F.broadcast(bitmap), "cell", "left")
        .filter(F.isnull("position") | (F.col("bits").bitwiseAND(bit) != 0))
        .withColumns(
            {
                "first": first,
                "context": F.slice(
                    "words", first + 1, F.col("position") + window - first
                ),
            }
        )
        .withColumn("n_words", F.size("words").cast("bigint"))
        .select("key", "n_words", "position", "gram", "fingerprint", "first", "context")
    )


def _index_passages(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct window as `passage` with the `holders` of it, and those as rows of `holders` and `item_id`.

    `holders` is a digest of a set of items, so the many windows of a passage that many items share have a single one.
    """
    starts = F.explode(
        F.sequence(F.lit(1), F.size("words") - F.col("needed") + 1)
    ).alias("start")
    passage = F.array_join(
        F.slice("words", F.col("start"), F.col("needed")), " "
    ).alias("passage")
    held = items.select("*", starts).select(passage, "item_id").distinct()
    digest = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), "item_id")).alias(f"half{seed}")
            for seed in (1, 2)
        ]
    )
    passages = materialize_parquet(
        held.groupBy("passage").agg(digest.alias("holders")), "passages"
    )
    specimens = passages.groupBy("holders").agg(F.min("passage").alias("passage"))
    return passages, join_lookup(held, specimens, ["passage"], "inner").drop("passage")


def _extract_candidate_windows(
    hits: DataFrame, lengths: Sequence[int], gram: int
) -> DataFrame:
    """For each hit, the `span` and `passage` of every window with its fingerprint that has one of the `lengths`."""
    shapes = [
        (min(size, gram), size, before)
        for size in lengths
        for before in range(size - min(size, gram) + 1)
    ]
    own_shapes = F.filter(
        F.lit([*map(list, shapes)]).cast("array<array<int>>"),
        lambda one: one[0] == F.col("gram"),
    )
    size = F.col("shape")[1]
    start = (F.col("position") - F.col("shape")[2]).cast("bigint")
    return (
        hits.select("*", F.explode(own_shapes).alias("shape"))
        .filter((start >= 0) & (start + size <= F.col("n_words")))
        .select(
            "key",
            F.struct(start.alias("start"), (start + size).alias("end")).alias("span"),
            F.concat_ws(
                " ", F.slice("context", (start - F.col("first") + 1).cast("int"), size)
            ).alias("passage"),
        )
    )


def _aggregate_hits(windows: DataFrame, holders: DataFrame) -> DataFrame:
    """For each `key` with true hits, its merged `spans` and its `item_ids`."""
    spans = _merge_spans(F.sort_array(F.collect_set("span"))).alias("spans")
    named = join_lookup(
        windows.select("key", "holders").distinct(), holders, ["holders"], "inner"
    )
    item_ids = named.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return windows.groupBy("key").agg(spans).join(item_ids, "key")


def _merge_spans(spans: Column) -> Column:
    """Join sorted (start, end) ranges that touch or overlap.

    With the ends sorted on their own, there is a gap wherever a start lies beyond the end before it.
    """

    def join(edges: Column) -> Column:
        starts, ends = edges["starts"], edges["ends"]
        opening = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        closing = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            opening,
            closing,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind(
        F.struct(
            spans["start"].alias("starts"), F.sort_array(spans["end"]).alias("ends")
        ),
        join,
    )
