"""Each deterministic query against its reference SQL, over the stored sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from riverbed.plans import history, keyed, record_streams, records, streams, text, windows
from tests.compare import assert_same_rows, duck, duck_pdf, spark_pdf

CASES = {
    "order_last_click": (history.order_last_click_query, history.ORDER_LAST_CLICK_SQL),
    "product_category_periods": (history.product_category_periods_query, history.PRODUCT_CATEGORY_PERIODS_SQL),
    "log_error_signatures": (history.log_error_signatures_query, history.LOG_ERROR_SIGNATURES_SQL),
    "file_word_weights": (history.file_word_weights_query, history.FILE_WORD_WEIGHTS_SQL),
    "weekly_user_retention": (history.weekly_user_retention_query, history.WEEKLY_USER_RETENTION_SQL),
    "stream_event_router": (record_streams.stream_event_router_query, record_streams.STREAM_EVENT_ROUTER_SQL),
    "stream_sensor_alert_counts": (record_streams.stream_sensor_alert_counts_query, record_streams.STREAM_SENSOR_ALERT_COUNTS_SQL),
    "stream_category_revenue_per_hour": (record_streams.stream_category_revenue_per_hour_query,
                                         record_streams.STREAM_CATEGORY_REVENUE_PER_HOUR_SQL),
    "word_count": (text.word_count_query, text.WORD_COUNT_SQL),
    "word_count_ascii_whitespace": (text.word_count_ascii_query, text.WORD_COUNT_ASCII_SQL),
    "word_count_with_empty_tokens": (text.word_count_keep_empty_query, text.WORD_COUNT_KEEP_EMPTY_SQL),
    "word_count_normalized": (text.word_count_normalized_query, text.WORD_COUNT_NORMALIZED_SQL),
    "long_words": (text.long_words_query, text.LONG_WORDS_SQL),
    "split_on_space": (text.split_on_space_query, text.SPLIT_ON_SPACE_SQL),
    "uppercase_lines": (text.uppercase_lines_query, text.UPPERCASE_LINES_SQL),
    "line_length_metrics": (text.line_length_metrics_query, text.LINE_LENGTH_METRICS_SQL),
    "labelled_lines": (text.labelled_lines_query, text.LABELLED_LINES_SQL),
    "log_error_count": (text.log_error_count_query, text.LOG_ERROR_COUNT_SQL),
    "log_errors_per_minute": (text.log_errors_per_minute_query, text.LOG_ERRORS_PER_MINUTE_SQL),
    "double_values": (keyed.double_values_query, keyed.DOUBLE_VALUES_SQL),
    "square_values": (keyed.square_values_query, keyed.SQUARE_VALUES_SQL),
    "parity_sums": (keyed.parity_sums_query, keyed.PARITY_SUMS_SQL),
    "group_order_amounts": (keyed.group_order_amounts_query, keyed.GROUP_ORDER_AMOUNTS_SQL),
    "cogroup_user_values_orders": (keyed.cogroup_user_values_orders_query, keyed.COGROUP_USER_VALUES_ORDERS_SQL),
    "user_value_totals": (keyed.user_value_totals_query, keyed.USER_VALUE_TOTALS_SQL),
    "count_per_event_type": (keyed.count_per_event_type_query, keyed.COUNT_PER_EVENT_TYPE_SQL),
    "latest_event_per_user": (keyed.latest_event_per_user_query, keyed.LATEST_EVENT_PER_USER_SQL),
    "running_count_per_user": (keyed.running_count_per_user_query, keyed.RUNNING_COUNT_PER_USER_SQL),
    "first_delivery_per_click": (keyed.first_delivery_per_click_query, keyed.FIRST_DELIVERY_PER_CLICK_SQL),
    "completed_order_totals": (records.completed_order_totals_query, records.COMPLETED_ORDER_TOTALS_SQL),
    "category_revenue_per_hour": (records.category_revenue_per_hour_query, records.CATEGORY_REVENUE_PER_HOUR_SQL),
    "latest_product_versions": (records.latest_product_versions_query, records.LATEST_PRODUCT_VERSIONS_SQL),
    "order_category_enrich": (records.order_category_enrich_query, records.ORDER_CATEGORY_ENRICH_SQL),
    "batched_address_check": (records.batched_address_check_query, records.BATCHED_ADDRESS_CHECK_SQL),
    "order_counters": (records.order_counters_query, records.ORDER_COUNTERS_SQL),
    "sensor_alert_counts": (records.sensor_alert_counts_query, records.SENSOR_ALERT_COUNTS_SQL),
    "order_revenue_per_category": (records.order_revenue_per_category_query, records.ORDER_REVENUE_PER_CATEGORY_SQL),
    "assign_event_time": (windows.assign_event_time_query, windows.ASSIGN_EVENT_TIME_SQL),
    "user_tumbling_counts": (windows.user_tumbling_counts_query, windows.USER_TUMBLING_COUNTS_SQL),
    "user_sliding_counts": (windows.user_sliding_counts_query, windows.USER_SLIDING_COUNTS_SQL),
    "user_session_counts": (windows.user_session_counts_query, windows.USER_SESSION_COUNTS_SQL),
    "user_window_counts_fan_out": (windows.user_window_counts_fan_out_query, windows.USER_WINDOW_COUNTS_FAN_OUT_SQL),
    "click_sessions": (windows.click_sessions_query, windows.CLICK_SESSIONS_SQL),
    "inactivity_counts": (windows.inactivity_counts_query, windows.INACTIVITY_COUNTS_SQL),
    "windowed_word_count": (windows.windowed_word_count_query, windows.WINDOWED_WORD_COUNT_SQL),
    "late_row_audit": (streams.late_row_audit_query, streams.LATE_ROW_AUDIT_SQL),
    "stream_user_window_counts": (streams.stream_user_window_counts_query, streams.STREAM_USER_WINDOW_COUNTS_SQL),
    "stream_user_totals": (streams.stream_user_totals_query, streams.STREAM_USER_TOTALS_SQL),
    "stream_token_count": (streams.stream_token_count_query, streams.STREAM_TOKEN_COUNT_SQL),
    "stream_triggered_word_count": (streams.stream_triggered_word_count_query, streams.STREAM_TRIGGERED_WORD_COUNT_SQL),
    "stream_word_count_per_minute": (streams.stream_word_count_per_minute_query, streams.STREAM_WORD_COUNT_PER_MINUTE_SQL),
    "stream_click_sessions": (streams.stream_click_sessions_query, streams.STREAM_CLICK_SESSIONS_SQL),
    "stream_inactivity_counts": (streams.stream_inactivity_counts_query, streams.STREAM_INACTIVITY_COUNTS_SQL),
    "stream_user_window_fan_out": (streams.stream_user_window_fan_out_query, streams.STREAM_USER_WINDOW_FAN_OUT_SQL),
    "stream_sensor_mean": (streams.stream_sensor_mean_query, streams.STREAM_SENSOR_MEAN_SQL),
    "stream_message_rate": (streams.stream_message_rate_query, streams.STREAM_MESSAGE_RATE_SQL),
    "stream_temperature_alerts": (streams.stream_temperature_alerts_query, records.TEMPERATURE_ALERTS_SQL),
    "stream_uppercase_relay": (streams.stream_uppercase_relay_query, streams.STREAM_UPPERCASE_RELAY_SQL),
    "stream_payload_decode": (streams.stream_payload_decode_query, streams.STREAM_PAYLOAD_DECODE_SQL),
    "stream_order_enrich": (streams.stream_order_enrich_query, records.ORDER_CATEGORY_ENRICH_SQL),
    "stream_order_counters": (streams.stream_order_counters_query, records.ORDER_COUNTERS_SQL),
    "stream_log_error_count": (streams.stream_log_error_count_query, text.LOG_ERROR_COUNT_SQL),
    "stream_running_count": (streams.stream_running_count_query, streams.STREAM_RUNNING_COUNT_SQL),
    "word_count_batch_stream_parity": (streams.word_count_batch_stream_parity_query,
                                       streams.WORD_COUNT_BATCH_STREAM_PARITY_SQL),
}


# sf0.01 is the main check; "odd" (when present) holds nulls, repeated rows and repeated keys.
DATA_SETS = ["sf0.01", "odd"]
_connections: dict = {}


def _con(root: str):
    if root not in _connections:
        _connections[root] = duck(root)
    return _connections[root]


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, data_set, name):
    root = os.path.join(data_root, data_set)
    if not os.path.isdir(root):
        pytest.skip(f"no {data_set} tables")
    query, sql = CASES[name]
    actual = spark_pdf(query(spark, root))
    expected = duck_pdf(_con(root), sql)
    assert_same_rows(actual, expected)
