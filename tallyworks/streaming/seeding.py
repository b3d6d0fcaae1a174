"""Seed brackets from a stream of scored candidates. The state store holds each bracket's best entrants and no more."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_ENTRANT_COLUMNS = ["candidate_id", "team", "score"]
_ENTRANTS_SCHEMA = "candidate_id array<bigint>, team array<string>, score array<double>"
_SEEDING_ORDER = [
    ("bracket_id", "ascending"),
    ("score", "descending"),
    ("candidate_id", "ascending"),
]


def compute_seed_updates(candidates: DataFrame, size: int) -> DataFrame:
    """The seeds, up to `size`, of the matches that a batch has changed or moved down. For the update output mode.

    The columns are those of `brackets.with_first_opponents`. Candidates without a score do not enter, and a row that
    is sent again enters once. A bracket whose best entrants stay the same gives no rows.
    """
    if size < 1:
        raise ValueError(f"A field has at least one seed, not {size}")

    def admit(
        key: tuple[int], arrivals: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        field = before = list(zip(*state.get)) if state.exists else []
        for part in arrivals:
            rivals = {*field, *zip(*(part[name].tolist() for name in _ENTRANT_COLUMNS))}
            field = sorted(rivals, key=lambda entrant: (-entrant[2], entrant[0]))[:size]
        if field != before:
            columns = tuple(map(list, zip(*field)))
            unmoved = next(
                (place for place, held in enumerate(before) if held != field[place]),
                len(before),
            )
            state.update(columns)
            yield pd.DataFrame(
                [(*key, unmoved, *columns)],
                columns=["bracket_id", "unmoved", *_ENTRANT_COLUMNS],
            )

    schema = f"bracket_id bigint, unmoved int, {_ENTRANTS_SCHEMA}"
    by_bracket = _prefilter_top_entrants(candidates, size).groupBy("bracket_id")
    fields = by_bracket.applyInPandasWithState(
        admit, schema, _ENTRANTS_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return _pair_seeds(fields)


def _prefilter_top_entrants(candidates: DataFrame, size: int) -> DataFrame:
    """The best `size` entrants per bracket of each Arrow batch, so that a huge bracket shrinks before its shuffle."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([])
            )
            seeded = distinct.sort_by(_SEEDING_ORDER)
            bracket = seeded["bracket_id"].to_numpy()
            yield from seeded.filter(
                np.arange(len(bracket)) - np.searchsorted(bracket, bracket) < size
            ).to_batches()

    entrants = candidates.where(F.isnotnull("score")).select(
        "bracket_id", *_ENTRANT_COLUMNS
    )
    return entrants.mapInArrow(best, entrants.schema.toNullable())


def _pair_seeds(fields: DataFrame) -> DataFrame:
    """A row per seed, from the first match that does not lie wholly among the `unmoved` leading seeds."""
    place = F.col("place")
    match_no = F.shiftright("place", 1) + 1
    seeds = fields.select(
        "*", F.posexplode(F.arrays_zip(*_ENTRANT_COLUMNS)).alias("place", "entrant")
    )
    return seeds.where(2 * match_no > F.col("unmoved")).select(
        "bracket_id",
        (place + 1).alias("seed"),
        "entrant.*",
        match_no.alias("match_no"),
        F.get("team", place.bitwiseXOR(1)).alias("opponent"),
    )
