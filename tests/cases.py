"""The exact analyses with their DuckDB statements and expected output schemas."""

from __future__ import annotations

from shoptrail.plans import (
    behaviour,
    campaign_analysis,
    campaign_table,
    funnel,
    insights,
    paths,
    quality,
    reports,
)
from shoptrail.operators.campaigns import tag_campaigns

# (name, analysis of a Clickstream, SQL, "column type, ..." of the result)
EXACT_CASES = [
    ("user_count", behaviour.user_count, behaviour.USER_COUNT_SQL, "num_users bigint"),
    ("avg_cookies_per_user", behaviour.avg_cookies_per_user, behaviour.AVG_COOKIES_PER_USER_SQL,
     "avg_cookies double"),
    ("monthly_visits_by_user", behaviour.monthly_visits_by_user,
     behaviour.MONTHLY_VISITS_BY_USER_SQL,
     "month_of_year string, month_date timestamp_ntz, user_id bigint, num_visits bigint"),
    ("events_by_type", behaviour.events_by_type, behaviour.EVENTS_BY_TYPE_SQL,
     "num_events bigint, event_type int"),
    ("purchase_visit_pct", behaviour.purchase_visit_pct, behaviour.PURCHASE_VISIT_PCT_SQL,
     "percent_of_visits_with_purchase double"),
    ("checkout_abandon_pct", behaviour.checkout_abandon_pct, behaviour.CHECKOUT_ABANDON_PCT_SQL,
     "percent_checkout_visits_without_purchase double"),
    ("top_pages", behaviour.top_pages, behaviour.TOP_PAGES_SQL,
     "num_page_views bigint, page_id int"),
    ("category_activity", behaviour.category_activity, behaviour.CATEGORY_ACTIVITY_SQL,
     "product_category string, num_views bigint, num_add_to_cart_events bigint"),
    ("top_purchased_products", behaviour.top_purchased_products,
     behaviour.TOP_PURCHASED_PRODUCTS_SQL, "num_purchases bigint, product_page string"),
    ("monthly_visits", behaviour.monthly_visits, behaviour.MONTHLY_VISITS_SQL,
     "month_of_year string, month_date timestamp_ntz, num_visits bigint"),
    ("purchase_visit_pct_distinct", behaviour.purchase_visit_pct_distinct,
     behaviour.PURCHASE_VISIT_PCT_DISTINCT_SQL, "percent_of_visits_with_purchase double"),
    ("checkout_abandon_pct_exact", behaviour.checkout_abandon_pct_exact,
     behaviour.CHECKOUT_ABANDON_PCT_EXACT_SQL,
     "percent_checkout_visits_without_purchase double"),
    ("top_pages_by_views", behaviour.top_pages_by_views, behaviour.TOP_PAGES_BY_VIEWS_SQL,
     "num_page_views bigint, page_id int"),
    ("category_page_views", behaviour.category_page_views, behaviour.CATEGORY_PAGE_VIEWS_SQL,
     "product_category string, num_views bigint, num_add_to_cart_events bigint"),
    ("product_stats", funnel.product_stats, funnel.PRODUCT_STATS_SQL,
     "product_id int, num_page_views bigint, num_times_added_to_cart bigint, "
     "num_times_not_purchased bigint, num_times_purchased bigint"),
    ("product_category_stats", funnel.product_category_stats, funnel.PRODUCT_CATEGORY_STATS_SQL,
     "product_category string, num_page_views bigint, num_times_added_to_cart bigint, "
     "num_times_not_purchased bigint, num_times_purchased bigint"),
    ("top_product", funnel.top_product, funnel.TOP_PRODUCT_SQL, "product string"),
    ("most_abandoned_product", funnel.most_abandoned_product, funnel.MOST_ABANDONED_PRODUCT_SQL,
     "product string, abandonment_rate double"),
    ("best_view_to_purchase", funnel.best_view_to_purchase, funnel.BEST_VIEW_TO_PURCHASE_SQL,
     "product string, purchase_view_percentage double"),
    ("avg_view_to_cart_product", funnel.avg_view_to_cart_product,
     funnel.AVG_VIEW_TO_CART_PRODUCT_SQL, "avg_conversion_rate double"),
    ("avg_view_to_cart_category", funnel.avg_view_to_cart_category,
     funnel.AVG_VIEW_TO_CART_CATEGORY_SQL, "avg_conversion_rate double"),
    ("avg_cart_to_purchase_product", funnel.avg_cart_to_purchase_product,
     funnel.AVG_CART_TO_PURCHASE_PRODUCT_SQL, "avg_conversion_rate double"),
    ("avg_cart_to_purchase_category", funnel.avg_cart_to_purchase_category,
     funnel.AVG_CART_TO_PURCHASE_CATEGORY_SQL, "avg_conversion_rate double"),
    ("funnel_complete", funnel.funnel_complete, funnel.FUNNEL_COMPLETE_SQL,
     "product_id int, num_page_views bigint, num_times_added_to_cart bigint, "
     "num_times_not_purchased bigint, num_times_purchased bigint"),
    ("product_leaders", funnel.product_leaders, funnel.PRODUCT_LEADERS_SQL,
     "metric string, product string, value bigint"),
    ("monthly_product_funnel", funnel.monthly_product_funnel, funnel.MONTHLY_PRODUCT_FUNNEL_SQL,
     "month_date timestamp_ntz, product_id int, num_page_views bigint, "
     "num_times_added_to_cart bigint, num_times_not_purchased bigint, num_times_purchased bigint"),
    ("ordered_checkout_funnel", funnel.ordered_checkout_funnel, funnel.ORDERED_CHECKOUT_FUNNEL_SQL,
     "stage int, stage_name string, num_visits bigint, pct_of_previous double"),
    ("enrich_events", paths.enrich_events, paths.ENRICH_EVENTS_SQL,
     "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, "
     "event_time timestamp_ntz, received_at timestamp_ntz, event_name string, page_name string, "
     "product_category string, product_id int"),
    ("filter_visits", paths.filter_visits, paths.FILTER_VISITS_SQL,
     "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, "
     "event_time timestamp_ntz, received_at timestamp_ntz, event_name string"),
    ("visit_paths", paths.visit_paths, paths.VISIT_PATHS_SQL,
     "visit_id string, event_str string, page_str string, pn_str string, pid_str string, "
     "pcat_str string"),
    ("explode_paths", paths.explode_paths, paths.EXPLODE_PATHS_SQL,
     "visit_id string, position int, event_name string, page_id string, page_name string, "
     "product_id string, product_category string"),
    ("page_transitions", paths.page_transitions, paths.PAGE_TRANSITIONS_SQL,
     "from_page_id int, to_page_id int, num_transitions bigint, num_visits bigint"),
    ("sessionize_by_inactivity", paths.sessionize_by_inactivity,
     paths.SESSIONIZE_BY_INACTIVITY_SQL,
     "cookie_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
     "num_events bigint, num_visits bigint"),
    ("campaign_to_cart", campaign_table.campaign_to_cart, campaign_table.CAMPAIGN_TO_CART_SQL,
     "user_id bigint, visit_id string, visit_start_time timestamp_ntz, page_views bigint, "
     "cart_adds bigint, purchase_flag int, campaign_name string, impression bigint, "
     "click bigint, cart_products string"),
    ("tag_campaigns", tag_campaigns, campaign_table.TAG_CAMPAIGNS_SQL,
     "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, "
     "event_time timestamp_ntz, received_at timestamp_ntz, campaign_id int, "
     "campaign_name string"),
    ("annotate_visits", campaign_table.annotate_visits, campaign_table.ANNOTATE_VISITS_SQL,
     "user_id bigint, visit_id string, sequence_number int, visit_start_time timestamp_ntz, "
     "page_views bigint, cart_adds bigint, purchase_flag int, campaign_name string, "
     "impression bigint, click bigint"),
    ("cart_sequence", campaign_table.cart_sequence, campaign_table.CART_SEQUENCE_SQL,
     "visit_id string, cookie_id string, sequence_str string, product_str string"),
    ("cart_items", campaign_table.cart_items, campaign_table.CART_ITEMS_SQL,
     "user_id bigint, visit_id string, visit_start_time timestamp_ntz, page_views bigint, "
     "cart_adds bigint, purchase_flag int, campaign_name string, impression bigint, "
     "click bigint, cart_products string, product string"),
    ("visit_summary", campaign_table.visit_summary, campaign_table.VISIT_SUMMARY_SQL,
     "user_id bigint, visit_id string, visit_start_time timestamp_ntz, page_views bigint, "
     "cart_adds bigint, purchase_flag int, campaign_name string, impression bigint, "
     "click bigint, cart_products string"),
    ("visit_count", insights.visit_count, insights.VISIT_COUNT_SQL, "num_visits bigint"),
    ("impression_visit_share", insights.impression_visit_share,
     insights.IMPRESSION_VISIT_SHARE_SQL,
     "all_visits bigint, visits_after_impression bigint, percent_visits_after_impression double"),
    ("purchase_visit_share", insights.purchase_visit_share, insights.PURCHASE_VISIT_SHARE_SQL,
     "all_visits bigint, purchase_after_visit bigint, percent_purchase_after_visit double"),
    ("purchases_after_impression", insights.purchases_after_impression,
     insights.PURCHASES_AFTER_IMPRESSION_SQL,
     "num_purchases bigint, num_impressions bigint, "
     "percent_of_purchases_after_impressions double"),
    ("purchases_after_impression_no_click", insights.purchases_after_impression_no_click,
     insights.PURCHASES_AFTER_IMPRESSION_NO_CLICK_SQL,
     "num_purchases bigint, num_impressions_no_clicks bigint, "
     "percent_of_purchases_after_impressions_no_clicks double"),
    ("campaign_conversion", insights.campaign_conversion, insights.CAMPAIGN_CONVERSION_SQL,
     "num_visits_from_campaign bigint, num_visits_from_campaign_with_purchase bigint, "
     "percent_visits_from_campaign_with_purchase double"),
    ("campaign_non_conversion", insights.campaign_non_conversion,
     insights.CAMPAIGN_NON_CONVERSION_SQL,
     "num_visits_from_impressions bigint, num_visits_from_campaign_no_purchase bigint, "
     "percent_visits_from_campaign_no_purchase double"),
    ("non_campaign_conversion", insights.non_campaign_conversion,
     insights.NON_CAMPAIGN_CONVERSION_SQL,
     "num_visits_not_from_campaign bigint, num_visits_aside_campaign_with_purchase bigint, "
     "percent_visits_aside_campaign_with_purchase double"),
    ("avg_cart_items_campaign", insights.avg_cart_items_campaign,
     insights.AVG_CART_ITEMS_CAMPAIGN_SQL, "avg_cart_items double"),
    ("avg_cart_items_non_campaign", insights.avg_cart_items_non_campaign,
     insights.AVG_CART_ITEMS_NON_CAMPAIGN_SQL, "avg_cart_items double"),
    ("total_cart_items_campaign", insights.total_cart_items_campaign,
     insights.TOTAL_CART_ITEMS_CAMPAIGN_SQL, "total_num_purchases bigint"),
    ("total_cart_items_non_campaign", insights.total_cart_items_non_campaign,
     insights.TOTAL_CART_ITEMS_NON_CAMPAIGN_SQL, "total_num_purchases bigint"),
    ("items_purchased_by_exposure", campaign_analysis.items_purchased_by_exposure,
     campaign_analysis.ITEMS_PURCHASED_BY_EXPOSURE_SQL,
     "exposed boolean, purchases bigint, items_purchased bigint, avg_items_purchased double, "
     "ratio_to_unexposed double"),
    ("campaign_user_exposure", campaign_analysis.campaign_user_exposure,
     campaign_analysis.CAMPAIGN_USER_EXPOSURE_SQL,
     "campaign_name string, exposed boolean, num_users bigint, num_visits bigint, "
     "page_views bigint, cart_adds bigint, purchases bigint, items_purchased bigint, "
     "purchase_rate double"),
    ("ad_segment_conversion", campaign_analysis.ad_segment_conversion,
     campaign_analysis.AD_SEGMENT_CONVERSION_SQL,
     "segment string, num_visits bigint, purchases bigint, purchase_rate double, "
     "share_of_purchases double, avg_items_purchased double"),
    ("purchase_rate_uplift", campaign_analysis.purchase_rate_uplift,
     campaign_analysis.PURCHASE_RATE_UPLIFT_SQL,
     "treatment string, control string, treatment_rate double, control_rate double, "
     "uplift_points double, uplift_percent double"),
    ("campaign_scorecard", campaign_analysis.campaign_scorecard,
     campaign_analysis.CAMPAIGN_SCORECARD_SQL,
     "campaign_name string, num_visits bigint, impressions bigint, clicks bigint, "
     "conversions bigint, conversion_rate double, items_purchased bigint"),
    ("campaign_repeat_purchases", campaign_analysis.campaign_repeat_purchases,
     campaign_analysis.CAMPAIGN_REPEAT_PURCHASES_SQL,
     "campaign_name string, buyers bigint, repeat_buyers bigint, repeat_purchases bigint, "
     "repeat_buyer_rate double"),
    ("campaign_daily_metrics", campaign_analysis.campaign_daily_metrics,
     campaign_analysis.CAMPAIGN_DAILY_METRICS_SQL,
     "campaign_name string, visit_date date, num_visits bigint, impressions bigint, "
     "clicks bigint, purchases bigint"),
    ("funnel_drop_off", funnel.funnel_drop_off, funnel.FUNNEL_DROP_OFF_SQL,
     "product_category string, stage int, stage_name string, num_visits bigint, "
     "left_after bigint, drop_off_pct double"),
    ("time_to_purchase", campaign_analysis.time_to_purchase,
     campaign_analysis.TIME_TO_PURCHASE_SQL,
     "campaign_name string, purchasing_visits bigint, avg_minutes_to_purchase double, "
     "max_minutes_to_purchase double, avg_events_before_purchase double"),
    ("digital_analysis_summary", reports.digital_analysis_summary,
     reports.DIGITAL_ANALYSIS_SUMMARY_SQL,
     "num_users bigint, avg_cookies double, percent_of_visits_with_purchase double, "
     "percent_of_purchasing_visits double, percent_checkout_visits_without_purchase double, "
     "percent_exact_checkout_visits_without_purchase double"),
    ("cookie_owner_conflicts", quality.cookie_owner_conflicts, quality.COOKIE_OWNER_CONFLICTS_SQL,
     "cookie_id string, num_users bigint, user_ids array<bigint>, first_start timestamp_ntz, "
     "last_start timestamp_ntz"),
    ("clean_user_cookies", quality.clean_user_cookies, quality.CLEAN_USER_COOKIES_SQL,
     "user_id bigint, cookie_id string, start_date timestamp_ntz, owners bigint, "
     "latest_owner boolean"),
    ("visit_sequence_check", quality.visit_sequence_check, quality.VISIT_SEQUENCE_CHECK_SQL,
     "visit_id string, num_events bigint, min_seq int, max_seq int, num_distinct_seq bigint, "
     "num_cookies bigint, time_reversed boolean"),
    ("validate_dimensions", quality.validate_dimensions, quality.VALIDATE_DIMENSIONS_SQL,
     "table_name string, key_value string, problem string"),
    ("late_arrival_report", quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL,
     "event_date date, num_events bigint, num_late bigint, late_pct double, "
     "max_delay_seconds double"),
    ("quarantine_events", quality.quarantine_events, quality.QUARANTINE_EVENTS_SQL,
     "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, "
     "event_time timestamp_ntz, received_at timestamp_ntz, reason string"),
    ("orphan_event_report", quality.orphan_event_report, quality.ORPHAN_EVENT_REPORT_SQL,
     "reason string, num_events bigint, num_visits bigint"),
]


def schema_text(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
