"""Fuzzy matching of duplicate customers, tolerant of misspelled names, birth date errors and address variations.

Scoring follows Fellegi and Sunter, "A Theory for Record Linkage" (1969): the rarer a value, the more weight agreement
on it carries. Common names and placeholder birth dates therefore get low weights without an explicit stop list.

Each value yields *blocking keys* (the ``clue`` column): one for the exact value, and one for each fuzzy variant that
near matches share. All ids with the same three keys match each other with the same score, so each is paired only with
the smallest id in its group. At any score threshold, these pairs give the same connected components as an all-pairs
comparison, while the row count grows linearly with the number of ids.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import deletions, normalized_words
from forecourt.operators.components import link_by_shared_keys
from forecourt.operators.frames import filter_not_null, alias_columns
from forecourt.operators.joins import fan_out_join, lookup_join
from forecourt.session import materialize, materialize_all

SAME = "same"
SIMILAR = "similar"
NO_MATCH = "none"

# Abbreviations used to normalize street addresses. Words mapped to an empty string are ignored.
_STREET_ABBREVIATIONS = {
    "street": "st",
    "road": "rd",
    "avenue": "ave",
    "lane": "ln",
    "jalan": "jl",
    "no": "",
    "number": "",
}


@dataclass(frozen=True)
class MatchField:
    """A comparison column, with the probabilities of an exact or a fuzzy-only match between two ids of one person."""

    name: str
    same: float
    similar: float
    blurred: Callable[[Column], Column]


def _date_variants(day: Column) -> Column:
    """Return date variants with each part masked in turn, plus one that ignores day/month order."""
    year, month, day_of_month = (
        F.split_part(day, F.lit("-"), F.lit(part)) for part in (1, 2, 3)
    )
    wildcard = F.lit("*")
    variants = (
        (wildcard, month, day_of_month),
        (year, wildcard, day_of_month),
        (year, month, wildcard),
        (year, F.least(month, day_of_month), F.greatest(month, day_of_month)),
    )
    return F.array(*(F.concat_ws("-", *variant) for variant in variants))


def _strip_city(place: Column) -> Column:
    return F.array(F.substring_index(place, ",", 1))


MATCH_FIELDS = (
    MatchField("name", same=0.6, similar=0.37, blurred=deletions),
    MatchField("birth", same=0.7, similar=0.1, blurred=_date_variants),
    MatchField("address", same=0.55, similar=0.05, blurred=_strip_city),
)


def find_probable_duplicates(
    customers: DataFrame,
    addresses: DataFrame,
    min_score: float = 0.5,
    duplicate_rate: float = 0.05,
) -> DataFrame:
    """Return likely duplicate id pairs with a match ``score`` from 0 to 1 and the match level of each field.

    ``duplicate_rate`` is the prior probability that an id has a duplicate.
    """
    person_df, address_df = materialize_all(*_build_profiles(customers, addresses))
    ids = materialize(person_df.select("id").distinct())
    population = max(ids.count(), 2)
    field_dfs = (
        person_df if field.name in person_df.columns else address_df
        for field in MATCH_FIELDS
    )
    evidence = materialize_all(
        *(
            _build_match_evidence(ids, df, field, population)
            for df, field in zip(field_dfs, MATCH_FIELDS)
        )
    )
    combinations = fan_out_join(*evidence, key="id")
    log_odds = sum(
        (F.col(f"{field.name}.weight") for field in MATCH_FIELDS),
        F.lit(math.log(duplicate_rate / population)),
    )

    blocking_keys = {
        f"{field.name}_clue": F.col(f"{field.name}.clue") for field in MATCH_FIELDS
    }
    score = 1 / (1 + F.exp(-log_odds))
    rarest_key = F.greatest(
        *(
            F.struct(f"{field.name}.weight", f"{field.name}.clue")
            for field in MATCH_FIELDS
        )
    )["clue"]
    scored_df = combinations.select(
        "id", *alias_columns({"score": score, "rarest": rarest_key, **blocking_keys})
    )
    # Only rows with a rare key score highly. Partitioning by it lets one task aggregate a pair's many links.
    scored_df = scored_df.filter(F.col("score") >= min_score).repartition("rarest")
    match_levels = (
        _match(key_col).alias(f"{field.name}_match")
        for field, key_col in zip(MATCH_FIELDS, blocking_keys)
    )
    return (
        link_by_shared_keys(
            scored_df, "id", ["rarest", *blocking_keys], few_holders=True
        )
        .groupBy(F.col("parent").alias("customer_id"), F.col("id").alias("other_id"))
        .agg(F.max(F.struct("score", *match_levels)).alias("verdict"))
        .select("customer_id", "other_id", "verdict.*")
    )


def _build_profiles(
    customers: DataFrame, addresses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Normalize customer and address records so that matching ignores case, accents, punctuation and word order.
    Any name recorded for an id can match in combination with any of its birth dates and addresses.
    """
    abbreviations = F.create_map(
        *(F.lit(word) for pair in _STREET_ABBREVIATIONS.items() for word in pair)
    )
    street_words = F.transform(
        normalized_words(F.col("Address")),
        lambda word: F.coalesce(abbreviations[word], word),
    )
    person_df = filter_not_null(customers, "ID").select(
        F.col("ID").alias("id"),
        _join_sorted_words(normalized_words(F.col("Name"))).alias("name"),
        F.col("Dob").cast("string").alias("birth"),
    )
    address_df = addresses.select(
        F.col("CustomerID").alias("id"),
        F.concat(
            _join_sorted_words(street_words),
            F.lit(","),
            F.concat_ws(" ", normalized_words(F.col("City"))),
        ).alias("address"),
    )
    return person_df, lookup_join(
        address_df, person_df.select("id").distinct(), ["id"], "left_semi"
    )


def _join_sorted_words(words: Column) -> Column:
    return F.nullif(F.trim(F.array_join(F.sort_array(words), " ")), F.lit(""))


def _clue(blocking_key: Column, weight: Column) -> Column:
    return F.struct(blocking_key.alias("clue"), weight.alias("weight"))


def _match(key_col: str) -> Column:
    """Derive the match level from a blocking key's sign: positive is exact, negative is fuzzy, zero is no match."""
    return (
        F.when(F.col(key_col) > 0, SAME)
        .when(F.col(key_col) < 0, SIMILAR)
        .otherwise(NO_MATCH)
    )


def _build_match_evidence(
    ids: DataFrame, profiles: DataFrame, field: MatchField, population: int
) -> DataFrame:
    """Return one row per id and shared blocking key for a field, plus a no-match row for every id."""
    keyed_df = lookup_join(
        profiles,
        _find_shared_blocking_keys(profiles, field, population),
        [field.name],
        "inner",
    )
    no_match = _clue(
        F.lit(0).cast("bigint"), F.lit(math.log(1 - field.same - field.similar))
    )
    return (
        keyed_df.select("id", F.explode("clues").alias(field.name))
        .distinct()
        .union(ids.select("id", no_match))
    )


def _find_shared_blocking_keys(
    profiles: DataFrame, field: MatchField, population: int
) -> DataFrame:
    """Return each field value's blocking keys that are shared with another id: at most one per character, plus two.

    A key has one row per distinct value that generates it, regardless of how many ids have those values.
    """
    value = F.col(field.name)
    blocking_key = F.col("clue")
    fuzzy_keys = F.transform(
        field.blurred(value),
        lambda variant: F.xxhash64(variant).bitwiseOR(F.lit(-(2**63))),
    )
    all_keys = F.array_prepend(
        fuzzy_keys, F.shiftrightunsigned(F.xxhash64(value), 1).bitwiseOR(F.lit(1))
    )
    key_window = Window.partitionBy("clue")
    u_probability = (F.col("ids") - 1) / (population - 1)
    weight = F.log(
        F.when(blocking_key > 0, field.same).otherwise(field.similar)
    ) - F.log(u_probability)
    return (
        filter_not_null(profiles, field.name)
        .groupBy(value)
        .agg(F.count_distinct("id").alias("ids"))
        .select(value, "ids", F.explode(all_keys).alias("clue"))
        .filter((blocking_key < 0) | (F.col("ids") > 1))
        .select(
            value,
            blocking_key,
            F.sum("ids").over(key_window).alias("ids"),
            F.count("*").over(key_window).alias("values"),
        )
        .filter((blocking_key > 0) | (F.col("values") > 1))
        .groupBy(value)
        .agg(F.collect_list(_clue(blocking_key, weight)).alias("clues"))
    )
