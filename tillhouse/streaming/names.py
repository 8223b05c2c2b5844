"""Default topic names for the warehouse layers: raw (ODS), detail (DWD) and derived (DWM)."""

RAW_LOG = "ods_base_log"
RAW_CHANGES = "ods_base_db"

START_LOG = "dwd_start_log"
PAGE_LOG = "dwd_page_log"
DISPLAY_LOG = "dwd_display_log"
DISTINCT_PAGE_LOG = "dwd_distinct_page_log"
ORDER_INFO = "dwd_order_info"
ORDER_DETAIL = "dwd_order_detail"
PAYMENT_INFO = "dwd_payment_info"
FAVORITES = "dwd_favor_info"
CART_ADDS = "dwd_cart_info"
REFUNDS = "dwd_order_refund_info"
COMMENTS = "dwd_comment_info"
DIMENSION_CHANGES = "dwd_dimension_changes"
CHANGELOG = "dwd_changelog"

UNIQUE_VISITS = "dwm_unique_visit"
BOUNCES = "dwm_user_jump_detail"
ORDER_WIDE = "dwm_order_wide"
PAYMENT_WIDE = "dwm_payment_wide"
PRICED_LINES = "dwm_priced_lines"
ORDER_PAIRS = "dwm_order_pairs"
ORDER_PAIR_CHANGES = "dwm_order_pair_changes"
UNPAID_ORDERS = "dwm_unpaid_orders"
RUNNING_COUNTS = "dwm_running_counts"
QUERY_RESULTS = "dwm_query_results"

# Dead-letter topics for records that jobs cannot process. The ``reason`` header gives the cause.
DIRTY_LOG = "dirty_log"
DIRTY_FACTS = "dirty_facts"
UNROUTED_CHANGES = "unrouted_changes"
