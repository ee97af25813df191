"""Entity matching: predict whether two ids are the same chapter, trained on reviewed pairs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.chapters import KEY, UNKNOWN_CITY
from refinery.functions.geo import haversine_distance_m, is_non_placeholder_latitude
from refinery.functions.text import normalize_name
from refinery.models.logistic import fit_logistic
from refinery.operators.joins import lookup_join
from refinery.scratch import materialize

# Stop words that describe the type of school without identifying it.
_GENERIC_WORDS = (
    r"\b(university|univ|college|coll|institute|inst|community|state|of|the|at|and)\b"
)


def score_pairs(silver: DataFrame, reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labelled pairs queued before the cutoff and return the rest with a ``match_score``.

    The score is a probability and is symmetric in the two ids. Pairs with a chapter missing from
    silver are dropped.
    """
    chapters = materialize(silver.select(KEY, _comparison_fields().alias("chapter")))
    pairs = reviews
    for side in "ab":
        join_key = f"{KEY}_{side}"
        lookup = chapters.select(
            F.col(KEY).alias(join_key), F.col("chapter").alias(side)
        )
        pairs = lookup_join(pairs, lookup, [join_key], count_keys_in=reviews)
    features = _build_pair_features(F.col("a"), F.col("b"))
    pairs = materialize(pairs.withColumns(features).drop("a", "b")).rows

    is_training = (F.col("queued_at") < cutoff) & F.col("same_chapter").isNotNull()
    model = fit_logistic(pairs.where(is_training), list(features), "same_chapter")
    scored = pairs.where(~is_training).withColumn("match_score", model.probability())
    return scored.select(
        "review_id", f"{KEY}_a", f"{KEY}_b", "same_chapter", "match_score"
    )


def _comparison_fields() -> Column:
    """Build a struct of the fields used for matching. Missing values and placeholders become null."""

    def normalize_or_null(column: str) -> Column:
        text = normalize_name(F.col(column))
        return F.when(~text.isin("", UNKNOWN_CITY.lower()), text)

    name = normalize_or_null("chapter_name")
    words = F.split(F.regexp_replace(name, _GENERIC_WORDS, " "), r"[\s\p{Punct}]+")
    return F.struct(
        name.alias("name"),
        F.array_join(F.array_sort(F.array_remove(words, "")), " ").alias("core"),
        normalize_or_null("city").alias("city"),
        "state_code",
        "longitude",
        F.when(is_non_placeholder_latitude(F.col("latitude")), F.col("latitude")).alias(
            "latitude"
        ),
    )


def _build_pair_features(a: Column, b: Column) -> dict[str, Column]:
    """Build symmetric pair features, imputing nulls with 0 and adding missing-value indicators."""

    def levenshtein_similarity(field: str) -> Column:
        max_length = F.greatest(F.length(a[field]), F.length(b[field]))
        return 1 - F.try_divide(F.levenshtein(a[field], b[field]), max_length)

    has_coordinates = a["latitude"].isNotNull() & b["latitude"].isNotNull()
    metres = haversine_distance_m(
        a["longitude"], a["latitude"], b["longitude"], b["latitude"]
    )
    distance = F.when(has_coordinates, metres)
    features = {
        "name_similarity": levenshtein_similarity("name"),
        "core_similarity": levenshtein_similarity("core"),
        "city_similarity": levenshtein_similarity("city"),
        "same_state": a["state_code"] == b["state_code"],
        "log_distance": F.log1p(distance),
        "next_door": distance <= 150,
    }
    imputed = {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }
    nullable_features = ("name_similarity", "city_similarity", "log_distance")
    return imputed | {
        f"no_{name}": features[name].isNull() for name in nullable_features
    }
