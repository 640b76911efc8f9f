"""Each job against the DuckDB statement that states what it returns, on the
smallest scale and on the table copy with nulls, repeated rows and keys."""

import os

import pytest

from adresponse.plans import encoding, evaluation, ingest, profiling, sampling
from tests.oracle import compare, duck

CASES = [
    (encoding.encode_app_or_site, encoding.APP_OR_SITE_CODES_SQL),
    (encoding.encode_network_zone, encoding.NETWORK_ZONE_CODES_SQL),
    (encoding.encode_network_location, encoding.NETWORK_LOCATION_CODES_SQL),
    (encoding.encode_os, encoding.OS_CODES_SQL),
    (encoding.encode_exchange, encoding.EXCHANGE_CODES_SQL),
    (encoding.encode_media, encoding.MEDIA_CODES_SQL),
    (encoding.impute_bid_floor, encoding.BID_FLOOR_IMPUTED_SQL),
    (encoding.encode_publisher, encoding.PUBLISHER_CODES_SQL),
    (encoding.encode_size, encoding.SIZE_CODES_SQL),
    (encoding.encode_city, encoding.CITY_CODES_SQL),
    (encoding.encode_type, encoding.TYPE_CODES_SQL),
    (encoding.encode_type_corrected, encoding.TYPE_CODES_CORRECTED_SQL),
    (encoding.encode_label, encoding.LABEL_VALUES_SQL),
    (encoding.encode_interests, encoding.INTEREST_FLAGS_SQL),
    (encoding.encode_interests_corrected, encoding.INTEREST_FLAGS_CORRECTED_SQL),
    (encoding.index_users, encoding.USER_INDEX_SQL),
    (encoding.apply_user_index, encoding.APPLIED_USER_INDEX_SQL),
    (encoding.encode_all_features, encoding.ALL_FEATURE_CODES_SQL),
    (encoding.prune_features, encoding.PRUNED_FEATURES_SQL),
    (encoding.assemble_features, encoding.ASSEMBLED_FEATURES_SQL),
    (encoding.join_feature_blocks, encoding.JOINED_FEATURE_BLOCKS_SQL),
    (encoding.select_by_position, encoding.POSITIONAL_COLUMNS_SQL),
    (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.classification_rates, evaluation.CLASSIFICATION_RATES_SQL),
    (evaluation.confusion_table, evaluation.CONFUSION_TABLE_SQL),
    (evaluation.score_logistic, evaluation.LOGISTIC_SCORES_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.metrics_by_segment, evaluation.SEGMENT_METRICS_SQL),
    (evaluation.daily_model_metrics, evaluation.DAILY_METRICS_SQL),
    (evaluation.score_glm, evaluation.MODEL3_PROBABILITIES_SQL),
    (sampling.filter_by_label, sampling.CLICK_ROWS_SQL),
    (sampling.ordered_split, sampling.ORDERED_SPLIT_SQL),
    (ingest.dedupe_impressions, ingest.DEDUPED_IMPRESSIONS_SQL),
    (ingest.quarantine_invalid_impressions, ingest.QUARANTINED_IMPRESSIONS_SQL),
    (profiling.profile_impression_fields, profiling.FIELD_PROFILE_SQL),
    (profiling.click_rate_by_feature_code, profiling.FEATURE_CODE_CLICK_RATES_SQL),
    (profiling.top_users_by_impressions, profiling.TOP_USERS_SQL),
    (evaluation.decode_predictions, evaluation.MODEL1_PREDICTIONS_SQL),
    (evaluation.score_calibration, evaluation.CALIBRATION_SQL),
    (evaluation.score_impressions_batch, evaluation.BATCH_SCORES_SQL),
    (ingest.ingest_impression_json, ingest.TYPED_LANDED_LINES_SQL),
    (ingest.ingest_quality_by_file, ingest.LANDING_QUALITY_SQL),
    (ingest.merge_impression_batch, ingest.MERGED_IMPRESSIONS_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duck(f"{data_root}/{s}") for s in SCALES if os.path.isdir(f"{data_root}/{s}")}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, connections, scale, job, sql):
    if scale not in connections:
        pytest.skip(f"no {scale} tables")
    ok, msg = compare(job(spark, f"{data_root}/{scale}"), connections[scale], sql)
    assert ok, msg
