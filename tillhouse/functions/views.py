"""Page view predicates and derived attributes. Each expression reads the columns of ``schemas.PAGE_LOG``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.numbers import whole_number

# Traffic segmentation dimensions: app version, channel, area and new-visitor flag.
SEGMENT_COLUMNS = ("vc", "ch", "ar", "is_new")


def segment() -> list[Column]:
    """Return the page view's traffic segment as four top-level columns."""
    return [col(f"common.{name}").alias(name) for name in SEGMENT_COLUMNS]


def is_entry() -> Column:
    """Return whether the page view starts a visit, i.e. has no previous page."""
    return coalesce(col("page.last_page_id"), lit("")) == ""


def is_search() -> Column:
    """Return whether the page view shows search results. If so, ``page.item`` is the query regardless of item type."""
    return (col("page.last_page_id") == "search") & col("page.item").isNotNull()


def is_product_page() -> Column:
    """Return whether the viewed page is the product detail page of a single SKU."""
    return (col("page.page_id") == "good_detail") & (col("page.item_type") == "sku_id")


def clicked_sku() -> Column:
    """Return the SKU ID of a product detail page view, or null."""
    return when(is_product_page(), whole_number(col("page.item")))


def displayed_sku(display: Column) -> Column:
    """Return the SKU ID of one impression in ``displays``, or null."""
    return when(display["item_type"] == "sku_id", whole_number(display["item"]))
