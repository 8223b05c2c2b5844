"""Column expressions for dashboard metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.numbers import rounded_ratio

# Word cloud weight of one keyword occurrence, by source.
SOURCE_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def source_weight(source: Column) -> Column:
    """Return the weight of a keyword source, or 0 if the source is unknown."""
    return coalesce(
        *[when(source == name, weight) for name, weight in SOURCE_WEIGHTS.items()],
        lit(0)
    )


def bounce_rate_percent(bounces: Column, visits: Column) -> Column:
    """Return the bounce rate as a percentage, rounded to two decimal places."""
    return rounded_ratio(bounces * 100, visits, 2)


def visit_ratios() -> dict[str, Column]:
    """Compute bounce rate, time per visit and pages per visit from aggregated visitor metrics.

    All are 0 if there are no visits or no visitors. Time per visit is rounded twice, first to milliseconds and
    then to tenths of a second.
    """
    visits = col("sv_ct")
    ratios = {
        "bounce_pct": bounce_rate_percent(col("uj_ct"), visits),
        "seconds_per_visit": rounded_ratio(
            rounded_ratio(col("dur_sum"), visits, 0), 1000, 1
        ),
        "pages_per_visit": rounded_ratio(col("pv_ct"), visits, 2),
    }
    has_traffic = (col("uv_ct") != 0) & (visits != 0)
    return {
        name: when(has_traffic, ratio).otherwise(0) for name, ratio in ratios.items()
    }
