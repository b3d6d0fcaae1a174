"""Seed and simulate any number of knockout brackets, of any size, in parallel.

Candidates have `bracket_id`, `candidate_id`, `team` and `score` columns; rows with a null score are excluded.
Adjacent seeds are paired (1 vs 2, 3 vs 4). The higher score wins, and a tie goes to the larger seed number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import probability_or_null
from tallyworks.operators.ordering import top_k, with_row_numbers
from tallyworks.operators.skew import join_lookup
from tallyworks.workspace import materialize

FIELD_SIZE = 16

# Round names keyed by the number of remaining entrants. Earlier rounds are named "Round of 16" and so on.
ROUND_NAMES = {8: "Quarterfinals", 4: "Semifinals", 2: "Final"}

_EARLY_ROUNDS = 5


def with_score(candidates: DataFrame, probability_col: str) -> DataFrame:
    """Select the candidate columns with `probability_col` as `score`. Values outside [0, 1] become null."""
    score = probability_or_null(F.col(probability_col))
    return candidates.select("candidate_id", "bracket_id", "team", score.alias("score"))


def _filter_scored(candidates: DataFrame) -> DataFrame:
    return candidates.filter(F.isnotnull("score"))


def _seeding_order() -> list[Column]:
    return [-F.col("score"), F.col("candidate_id")]


def select_top_seeds(candidates: DataFrame, num_seeds: int) -> DataFrame:
    """Return each bracket's top `num_seeds` entrants, assigning `seed` by score descending, then `candidate_id`."""
    return top_k(
        _filter_scored(candidates), ["bracket_id"], _seeding_order(), num_seeds, "seed"
    )


def with_first_opponents(seeds: DataFrame) -> DataFrame:
    """Add each seed's first-round `match_no` and `opponent`. The opponent is null for an unpaired last seed."""
    seed_window = Window.partitionBy("bracket_id").orderBy("seed")
    opponent = F.when(
        F.col("seed") % 2 == 1, F.lead("team").over(seed_window)
    ).otherwise(F.lag("team").over(seed_window))
    return seeds.withColumns(
        {"match_no": F.shiftright(F.col("seed") + 1, 1), "opponent": opponent}
    )


def build_standard_fields(candidates: DataFrame, size: int = FIELD_SIZE) -> DataFrame:
    """Select each bracket's top `size` entrants. A smaller bracket is kept only if its size is a power of two."""
    if size.bit_count() != 1:
        raise ValueError(f"A field's size is a power of two, not {size}")
    seeds = select_top_seeds(candidates, size).withColumn(
        "field_size", F.count("*").over(Window.partitionBy("bracket_id"))
    )
    return seeds.filter(F.bit_count("field_size") == 1)


def unfilled_brackets(
    candidates: DataFrame, size: int = FIELD_SIZE, fewest: int = 2
) -> DataFrame:
    """Find brackets whose `entrants` count cannot form a standard field of at least `fewest` entrants."""
    entrant_count = F.col("entrants")
    is_filled = (entrant_count >= size) | (
        (entrant_count >= fewest) & (F.bit_count(entrant_count) == 1)
    )
    return (
        candidates.groupBy("bracket_id")
        .agg(F.count("score").alias("entrants"))
        .filter(~is_filled)
    )


def build_open_fields(candidates: DataFrame) -> DataFrame:
    """Select each bracket's top entrants, rounding the entrant count down to a power of two."""
    seeds = with_row_numbers(
        _filter_scored(candidates),
        ["bracket_id"],
        _seeding_order(),
        "seed",
        size="entrants",
    )
    field_size = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), _bit_length(F.col("entrants")) - 1
    )
    return (
        seeds.withColumn("field_size", field_size)
        .filter(F.col("seed") <= F.col("field_size"))
        .drop("entrants")
    )


def build_list_order_fields(candidates: DataFrame) -> DataFrame:
    """Seed all entrants of each bracket in `candidate_id` order instead of by score."""
    return with_row_numbers(
        _filter_scored(candidates),
        ["bracket_id"],
        ["candidate_id"],
        "seed",
        size="field_size",
    )


def _bit_length(number: Column) -> Column:
    return F.length(F.bin(number))


def _shift_right(number: Column, num_bits: Column) -> Column:
    return F.call_function("shiftright", number, num_bits)


def _entrant_struct() -> Column:
    """Build an entrant struct with its fields ordered so that the greater struct is the match winner."""
    return F.struct("score", "seed", "candidate_id", "team")


def simulate_knockout(
    fields: DataFrame, max_field_size: int | None = None
) -> DataFrame:
    """Return each match's `round_no`, `match_no`, `entrants_left`, and `first`, `second` and `winner` entrants.

    The winner of a block of adjacent seeds is the block's maximum, so rounds can be computed independently: one
    aggregation covers the early rounds, and a second covers the rest using the few remaining entrants. The second
    is skipped if `max_field_size` is small enough. An entrant without an opponent gets a bye and no match row.
    """
    matches = _simulate_rounds(
        fields.select("bracket_id", "field_size", _entrant_struct().alias("winner")),
        1,
        _EARLY_ROUNDS,
    )
    if max_field_size is None or max_field_size > 2**_EARLY_ROUNDS:
        matches = materialize(matches)
        early_winners = matches.filter(
            (F.col("round_no") == _EARLY_ROUNDS)
            & (F.col("field_size") > 2**_EARLY_ROUNDS)
        )
        matches = matches.unionByName(
            _simulate_rounds(early_winners, _EARLY_ROUNDS + 1, None)
        )
    entrants_left = _shift_right(F.col("field_size") - 1, F.col("round_no") - 1) + 1
    return (
        matches.filter(F.isnotnull("second"))
        .withColumn("entrants_left", entrants_left)
        .drop("field_size")
    )


def _simulate_rounds(
    winners: DataFrame, first_round: int, last_round: int | None
) -> DataFrame:
    rounds = F.sequence(
        F.lit(first_round),
        F.least(_bit_length(F.col("field_size") - 1), F.lit(last_round)),
    )
    seed_index = F.col("winner.seed") - 1
    round_no = F.col("round_no")
    is_first = _shift_right(seed_index, round_no - 1) % 2 == 0
    return (
        winners.select(
            "bracket_id", "field_size", "winner", F.explode(rounds).alias("round_no")
        )
        .groupBy(
            "bracket_id",
            "field_size",
            "round_no",
            (_shift_right(seed_index, round_no) + 1).alias("match_no"),
        )
        .agg(
            F.max(F.when(is_first, F.col("winner"))).alias("first"),
            F.max(F.when(~is_first, F.col("winner"))).alias("second"),
        )
        .withColumn("winner", F.greatest("first", "second"))
    )


def build_match_report(candidates: DataFrame, size: int = FIELD_SIZE) -> DataFrame:
    """Report the standard fields' matches with round names, team names and scores rounded to three decimals."""
    entrants_left = F.col("entrants_left")
    round_names = F.create_map(
        *[F.lit(value) for pair in ROUND_NAMES.items() for value in pair]
    )
    return simulate_knockout(build_standard_fields(candidates, size), size).select(
        "bracket_id",
        "round_no",
        "match_no",
        F.coalesce(
            round_names[entrants_left.cast("int")],
            F.concat(F.lit("Round of "), entrants_left),
        ).alias("round_name"),
        F.concat_ws(" vs ", "first.team", "second.team").alias("match_label"),
        F.col("first.team").alias("team1"),
        F.col("second.team").alias("team2"),
        F.col("winner.team").alias("winner"),
        F.bround("first.score", 3).alias("prob_team1"),
        F.bround("second.score", 3).alias("prob_team2"),
    )


def flag_champions(candidates: DataFrame, size: int = FIELD_SIZE) -> DataFrame:
    """Flag each candidate with `predicted_champion`: 1 if its team wins the bracket's standard field, else 0."""
    champions = (
        build_standard_fields(candidates, size)
        .groupBy("bracket_id")
        .agg(F.max(_entrant_struct())["team"].alias("champion"))
    )
    return join_lookup(candidates, champions, ["bracket_id"]).select(
        "candidate_id",
        "bracket_id",
        "team",
        F.col("score").alias("probability_finalist"),
        F.when(F.col("team") == F.col("champion"), 1)
        .otherwise(0)
        .alias("predicted_champion"),
    )
