"""Country rankings on renewables and schooling, by combined rank and by Pareto front."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from joulebook.analytics.figures import compute_renewables_and_schooling_means
from joulebook.functions.expressions import rounded_sort_key
from joulebook.functions.measures import DECADE, HAS_COUNTRY_YEAR, YearRange, within
from joulebook.model import RANKING_YEARS
from joulebook.operators.fronts import leading_fronts
from joulebook.operators.ranking import combined_rank
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import Dataset


def rank_renewables_by_decade(
    energy_feed: DataFrame, education_feed: DataFrame
) -> DataFrame:
    """Compute each country's combined rank per decade and the places gained since the previous decade."""
    feeds = (
        feed.withColumn("decade", expr(DECADE))
        for feed in (energy_feed, education_feed)
    )
    scores = compute_renewables_and_schooling_means(
        *feeds, ["country", "decade"], HAS_COUNTRY_YEAR
    )
    prev_decade_window = (
        Window.partitionBy("country")
        .orderBy(col("decade").cast("long"))
        .rangeBetween(-10, -10)
    )
    return combined_rank(scores, "country", by=["decade"]).withColumn(
        "places_gained",
        F.max("combined_rank").over(prev_decade_window) - col("combined_rank"),
    )


def compute_pareto_fronts(
    energy_feed: DataFrame,
    education_feed: DataFrame,
    years: YearRange = RANKING_YEARS,
    fronts: int = 5,
) -> DataFrame:
    """Return the countries in the first `fronts` Pareto fronts, where each front is dominated only by earlier ones."""
    condition = f"country IS NOT NULL AND {within(years)}"
    scores = compute_renewables_and_schooling_means(
        energy_feed, education_feed, ["country"], condition
    )
    countries_df = checkpoint_rows(
        scores["mean_renewables"]
        .join(scores["mean_schooling"].filter("mean_schooling IS NOT NULL"), "country")
        .selectExpr(
            "*",
            f"-{rounded_sort_key('mean_renewables')} AS x",
            f"-{rounded_sort_key('mean_schooling')} AS y",
        )
    )
    pareto_df = countries_df.join(
        leading_fronts(countries_df, "x", "y", fronts), ["x", "y"]
    )
    return pareto_df.select("country", "front_no", *scores)


def run_renewables_rank_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the combined ranking per decade and each country's change in rank."""
    return rank_renewables_by_decade(*Dataset(spark, data_dir).feeds())


def run_renewables_education_fronts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first five Pareto fronts for 1980 to 2010, which do not depend on how the two metrics are weighted."""
    return compute_pareto_fronts(*Dataset(spark, data_dir).feeds())
