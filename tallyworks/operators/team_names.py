"""Find team names in match data that are missing from the registry, and resolve them to registered teams.

`team_stats` holds per-match or aggregated stats: any DataFrame with `year`, `team` and `matches_played`.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import ascii_lower, empty_to_null, keep_alphanumeric
from tallyworks.operators.skew import join_lookup
from tallyworks.operators.team_features import select_registry_features
from tallyworks.workspace import materialize, run_concurrently

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_CLUB_SUFFIX = "fc"
# The min and max team names are enough to distinguish a unique match from an ambiguous one.
_RANGE_COLUMNS = ("lowest", "highest")


def _summarize_name_usage(team_stats: DataFrame) -> DataFrame:
    return team_stats.groupBy("team").agg(
        F.sum("matches_played").alias("side_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def find_unmatched_names(team_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Return unregistered names, matched against registered teams with the same ASCII letters and digits.

    `lookalikes` counts those teams, and `suggestion` names the team if there is exactly one.
    """
    join_key = empty_to_null(ascii_lower(keep_alphanumeric("team"))).alias("plain")
    suggestions = teams.groupBy(join_key).agg(
        F.count("*").alias("lookalikes"), F.min("team").alias("suggestion")
    )
    unmatched = (
        _summarize_name_usage(team_stats)
        .join(teams, "team", "left_anti")
        .select("*", join_key)
    )
    return (
        join_lookup(unmatched, suggestions, ["plain"])
        .fillna({"lookalikes": 0})
        .withColumn("suggestion", F.when(F.col("lookalikes") == 1, F.col("suggestion")))
        .drop("plain")
    )


def normalize_name(text: Column | str) -> Column:
    """Lowercase a name and remove markup, accents, whitespace, punctuation and a trailing "FC". Return null if empty.

    Text before an unmatched ">" is treated as part of a truncated tag. Undecodable characters keep their position.
    """

    @F.pandas_udf("string")
    def normalize_unicode(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFKD", name).lower(), na_action="ignore"
        )

    plain_text = F.substring_index(
        F.regexp_replace(F.make_valid_utf8(text), "<[^>]*>", ""), ">", -1
    )
    words = F.regexp_replace(
        F.regexp_replace(normalize_unicode(plain_text), r"\pM", ""),
        rf"[^\pL\pN{_REPLACEMENT_CHAR}]+",
        " ",
    )
    return empty_to_null(F.regexp_replace(words, rf"(?<![^ ]){_CLUB_SUFFIX} ?\z| ", ""))


def reconcile_names(
    team_stats: DataFrame, teams: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Return one row per `name` in the match data, with the registered `team` it resolves to and its confederation.

    Names match if they are equal after `normalize_name`. In the match data, an undecodable character acts as a
    single-character wildcard. The first rule that finds a registered team is applied and recorded in `method`:

    - "exact": the name is registered.
    - "spelling" or "broken_character": the normalized name matches a registered team.
    - "listed": it matches a `name` in `aliases` whose `team` matches a registered team, directly or via other aliases.

    The name is "ambiguous" if that rule finds several teams, and "unmatched" if no rule finds any. Fuzzy matching is
    not used, since many participating teams are not registered at all.
    """

    def build_name_lookup() -> DataFrame:
        registered = teams.select(
            normalize_name("team").alias("form"),
            *[F.col("team").alias(col_name) for col_name in _RANGE_COLUMNS],
        )
        registered = materialize(
            registered.groupBy("form").agg(*_team_range())
        ).withColumn("is_listed", F.lit(False))
        return (
            registered
            if aliases is None
            else registered.unionByName(_resolve_alias_chains(aliases, registered))
        )

    usage = _summarize_name_usage(team_stats).select(
        F.col("team").alias("name"), "side_count", normalize_name("team").alias("form")
    )
    names, lookup = run_concurrently(
        team_stats.sparkSession, lambda: materialize(usage), build_name_lookup
    )
    lookup = (
        lookup.unionByName(_build_corrupted_variants(lookup, names))
        .groupBy("form", "is_listed")
        .agg(*_team_range())
    )
    best_matches = (
        lookup.groupBy("form")
        .agg(F.min(F.struct("is_listed", *_RANGE_COLUMNS)).alias("best"))
        .select("form", "best.*")
    )

    exact_names = teams.select(
        F.col("team").alias("name"), F.lit(True).alias("is_exact")
    )
    team = F.when(F.col("is_exact"), F.col("name")).when(
        F.col("lowest") == F.col("highest"), F.col("lowest")
    )
    method = (
        F.when(F.col("is_exact"), "exact")
        .when(F.isnull("lowest"), "unmatched")
        .when(team.isNull(), "ambiguous")
        .when(F.col("is_listed"), "listed")
        .otherwise(
            F.when(
                F.col("form").contains(_REPLACEMENT_CHAR), "broken_character"
            ).otherwise("spelling")
        )
    )
    joined = join_lookup(
        names.join(exact_names, "name", "left"), best_matches, ["form"]
    )
    return join_lookup(
        joined.withColumns({"team": team, "method": method}),
        select_registry_features(teams),
        ["team"],
    ).select("name", "team", "method", "confederation", "side_count")


def _team_range() -> list[Column]:
    return [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]


def _resolve_alias_chains(aliases: DataFrame, registered: DataFrame) -> DataFrame:
    """Return each alias's normalized `form` with the min and max of the registered teams its chains reach first.

    Ranges propagate backwards along the alias edges until convergence. Pointer jumping doubles the length of each
    form's `shortcut` per iteration, so long chains converge quickly. A cycle resolves only through edges that leave it.
    """
    edges = materialize(
        aliases.select(
            normalize_name("name").alias("form"), normalize_name("team").alias("next")
        )
    )
    edges = join_lookup(
        edges.dropna().distinct(),
        registered.withColumnRenamed("form", "next"),
        ["next"],
    )
    edges = materialize(
        edges.select(
            "form",
            F.when(F.isnull("lowest"), F.col("next")).alias("next"),
            *_RANGE_COLUMNS,
        )
    )
    direct_edges = edges.select("form", "next", F.lit(False).alias("is_shortcut"))
    state = edges.groupBy("form").agg(*_team_range(), F.min("next").alias("shortcut"))
    while True:
        active_edges = direct_edges.union(
            state.select("form", "shortcut", F.lit(True))
        ).dropna()
        messages = join_lookup(
            active_edges, state.withColumnRenamed("form", "next"), ["next"], "inner"
        )
        messages = messages.unionByName(
            state.withColumn("before", F.struct(*_RANGE_COLUMNS)),
            allowMissingColumns=True,
        )
        shortcut = F.min(F.when(F.col("is_shortcut"), F.col("shortcut"))).alias(
            "shortcut"
        )
        updated = materialize(
            messages.groupBy("form").agg(
                *_team_range(), shortcut, F.min("before").alias("before")
            )
        )
        state = updated.drop("before")
        if updated.where(F.struct(*_RANGE_COLUMNS) != F.col("before")).isEmpty():
            return state.dropna(subset="lowest").select(
                "form", *_RANGE_COLUMNS, F.lit(True).alias("is_listed")
            )


def _build_corrupted_variants(lookup: DataFrame, names: DataFrame) -> DataFrame:
    """Mask `lookup` forms with replacement characters at the positions seen in `names` of equal length and prefix."""
    form = F.col("form")
    length = F.length("form").alias("length")
    corrupt_positions = F.array_compact(
        F.transform(
            F.split(form, ""),
            lambda char, index: F.when(char == _REPLACEMENT_CHAR, index + 1),
        )
    )
    prefix = F.substring_index(form, _REPLACEMENT_CHAR, 1).alias("intact")
    masks = (
        names.where(form.contains(_REPLACEMENT_CHAR))
        .select(length, prefix, corrupt_positions.alias("lost"))
        .distinct()
    )
    prefix_lengths = masks.select(
        "length", F.length("intact").alias("width")
    ).distinct()
    length_matches = join_lookup(
        lookup.select("*", length), prefix_lengths, ["length"], "inner"
    )
    prefix_matches = join_lookup(
        length_matches.withColumn("intact", F.left(form, "width")),
        masks,
        ["length", "intact"],
        "inner",
    )
    masked_form = F.aggregate(
        "lost",
        form,
        lambda acc, position: F.overlay(acc, F.lit(_REPLACEMENT_CHAR), position),
    )
    return prefix_matches.withColumn("form", masked_form).select(lookup.columns)


def with_registered_names(team_stats: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Replace each `team` resolved by `reconcile_names` with its registered name."""
    name_mapping = (
        reconciled.where(F.col("name") != F.col("team"))
        .select("name", "team")
        .toDF("team", "_registered")
    )
    renamed = join_lookup(team_stats, name_mapping, ["team"]).withColumn(
        "team", F.coalesce("_registered", "team")
    )
    return renamed.drop("_registered")
