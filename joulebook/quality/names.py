"""Entity resolution for country name variants that an exact join would fail to match."""

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, pandas_udf

from joulebook.functions.expressions import exprs
from joulebook.operators.components import connected_components
from joulebook.operators.fuzzy import edit_distance_join
from joulebook.operators.joins import prepare_skew_lookup
from joulebook.operators.reshape import union_all
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import Dataset


def normalize_name(column: str) -> Column:
    """Normalize a name to lowercase letters and digits. Uses a UDF because Spark lacks Unicode decomposition."""

    @pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        decomposed = (unicodedata.normalize("NFKD", name).lower() for name in names)
        return pd.Series(
            [
                "".join(c for c in name if c.isalpha() or c.isdecimal())
                for name in decomposed
            ]
        )

    return normalize_udf(column)


def match_country_names(
    energy_feed: DataFrame, education_feed: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match education country names missing from the energy feed to all energy names within `max_edits` edits.

    Case, accents, punctuation and whitespace are ignored. `is_best` flags the closest match for each name.
    """
    mentions = energy_feed.selectExpr("country", "true AS in_energy").unionByName(
        education_feed.selectExpr("country", "false AS in_energy")
    )
    distinct_names = (
        mentions.where("country IS NOT NULL")
        .groupBy("country")
        .agg(F.max("in_energy").alias("in_energy"))
    )
    normalized_names = checkpoint_rows(
        distinct_names.withColumn("text", normalize_name("country"))
    ).where("text != ''")
    unmatched_names = normalized_names.where("NOT in_energy")
    energy_names = normalized_names.where("in_energy")
    matches = checkpoint_rows(
        edit_distance_join(unmatched_names, energy_names, max_edits)
        .join(
            unmatched_names.selectExpr(
                "text AS left_text", "country AS education_name"
            ),
            "left_text",
        )
        .join(
            energy_names.selectExpr("text AS right_text", "country AS energy_name"),
            "right_text",
        )
        .select("education_name", "energy_name", "distance")
    )
    best_matches = matches.groupBy("education_name").agg(
        expr("min(struct(distance, energy_name)).energy_name AS best")
    )
    return matches.join(prepare_skew_lookup(best_matches), "education_name").selectExpr(
        *matches.columns, "energy_name = best AS is_best"
    )


def resolve_country_identities(*feeds: DataFrame) -> DataFrame:
    """Group country names into connected components, linking them transitively through shared country codes."""
    mentions = checkpoint_rows(_extract_country_mentions(feeds).distinct())
    # Attribute each code to its minimum name so that it is counted only once.
    code_counts = (
        mentions.selectExpr("country", "0 AS codes")
        .unionByName(
            _get_min_name_per_value(mentions, "code").selectExpr(
                "first_name AS country", "1 AS codes"
            )
        )
        .groupBy("country")
        .agg(F.sum("codes").alias("codes"))
    )
    members = _with_group_name(code_counts, _build_name_edges(mentions, "code"))
    groups = members.groupBy("group_name").agg(
        *exprs("count(*) AS group_names", "sum(codes) AS group_codes")
    )
    return members.join(prepare_skew_lookup(groups), "group_name").select(
        "country", *groups.columns
    )


def build_canonical_name_mapping(*feeds: DataFrame) -> DataFrame:
    """Map each country name to a `canonical_name` to use as the join key: the most frequent name in its group.

    Names are grouped if they share a code or differ only in case, accents, punctuation and whitespace.
    Fuzzy matches are not merged, since the names of different countries can differ by a single letter.
    """
    mentions = checkpoint_rows(
        _extract_country_mentions(feeds)
        .groupBy("country", "code")
        .count()
        .withColumn("text", normalize_name("country"))
    )
    name_counts = mentions.groupBy("country").agg(F.sum("count").alias("feed_rows"))
    members = _with_group_name(
        name_counts,
        _build_name_edges(mentions, "code").union(_build_name_edges(mentions, "text")),
    )
    groups = members.groupBy("group_name").agg(
        expr("min(struct(-feed_rows, country)).country AS canonical_name")
    )
    return members.join(prepare_skew_lookup(groups), "group_name").select(
        "country", "canonical_name", "feed_rows"
    )


def with_canonical_names(feed: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Replace the feed's country names with the canonical names from `build_canonical_name_mapping`."""
    joined = feed.join(
        name_mapping.select("country", "canonical_name"), "country", "left"
    )
    return joined.withColumn("country", coalesce("canonical_name", "country")).select(
        *feed.columns
    )


def _extract_country_mentions(feeds: Iterable[DataFrame]) -> DataFrame:
    mentions = union_all(
        feed.selectExpr("country", "country_code AS code") for feed in feeds
    )
    return mentions.where("country IS NOT NULL")


def _get_min_name_per_value(mentions: DataFrame, key_column: str) -> DataFrame:
    """Return the minimum country name for each value of `key_column`, excluding null and empty values."""
    return (
        mentions.where(f"{key_column} != ''")
        .groupBy(key_column)
        .agg(F.min("country").alias("first_name"))
    )


def _build_name_edges(mentions: DataFrame, key_column: str) -> DataFrame:
    """Build edges from each name to the minimum name with the same key, giving the same components as all pairs."""
    return mentions.join(
        prepare_skew_lookup(_get_min_name_per_value(mentions, key_column)), key_column
    ).selectExpr("country AS a", "first_name AS b")


def _with_group_name(names: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "country")
    return names.join(components, "country", "left").withColumn(
        "group_name", coalesce("root", "country")
    )


def run_country_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy matches for education feed country names that have no exact match in the energy feed."""
    return match_country_names(*Dataset(spark, data_dir).feeds())


def run_country_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each country's name variants across the feeds so that its full history can be joined."""
    return resolve_country_identities(*Dataset(spark, data_dir).feeds())


def run_canonical_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a canonical name per country so that joins do not drop renamed countries or spelling variants."""
    return build_canonical_name_mapping(*Dataset(spark, data_dir).feeds())
