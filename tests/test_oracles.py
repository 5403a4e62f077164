"""Every query with a SQL statement of its result, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from table_checks import assert_matches_sql
from tabkit.plans import catalogue, cleaning, exports, feature_reports, model, neighbours, revisions, scoring, words

# (query, its SQL); all of them are checked on the small tables and on the odd tables
# (NULLs, repeated rows and keys) unless marked as depending on the stored data.
ORACLES = [
    (catalogue.select_named_columns, catalogue.SELECT_NAMED_COLUMNS_SQL),
    (catalogue.column_slice_preview, catalogue.COLUMN_SLICE_PREVIEW_SQL),
    (catalogue.drop_listed_columns, catalogue.DROP_LISTED_COLUMNS_SQL),
    (catalogue.class_filter, catalogue.CLASS_FILTER_SQL),
    (catalogue.constant_columns, catalogue.CONSTANT_COLUMNS_SQL),
    (catalogue.fill_missing, catalogue.FILL_MISSING_SQL),
    (catalogue.join_labels, catalogue.JOIN_LABELS_SQL),
    (catalogue.ror_error_bounds, catalogue.ROR_ERROR_BOUNDS_SQL),
    (catalogue.catalogue_shape, catalogue.CATALOGUE_SHAPE_SQL),
    (catalogue.schema_profile, catalogue.SCHEMA_PROFILE_SQL),
    (catalogue.disposition_counts, catalogue.DISPOSITION_COUNTS_SQL),
    (catalogue.distinct_counts, catalogue.DISTINCT_COUNTS_SQL),
    (catalogue.describe_time0_err1, catalogue.DESCRIBE_TIME0_ERR1_SQL),
    (catalogue.describe_numeric_columns, catalogue.DESCRIBE_NUMERIC_COLUMNS_SQL),
    (catalogue.class_counts_by_delivery, catalogue.CLASS_COUNTS_BY_DELIVERY_SQL),
    (catalogue.feature_means_by_class, catalogue.FEATURE_MEANS_BY_CLASS_SQL),
    (catalogue.catalogue_row_checks, catalogue.CATALOGUE_ROW_CHECKS_SQL),
    (catalogue.schema_against_dictionary, catalogue.SCHEMA_AGAINST_DICTIONARY_SQL),
    (catalogue.candidates_per_star, catalogue.CANDIDATES_PER_STAR_SQL),
    (catalogue.dedup_catalogue, catalogue.DEDUP_CATALOGUE_SQL),
    (scoring.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
    (scoring.roc_auc, scoring.ROC_AUC_SQL),
    (scoring.hard_label_auc, scoring.HARD_LABEL_AUC_SQL),
    (scoring.roc_curve, scoring.ROC_CURVE_SQL),
    (scoring.roc_chart_series, scoring.ROC_CHART_SERIES_SQL),
    (scoring.auc_by_delivery, scoring.AUC_BY_DELIVERY_SQL),
    (scoring.threshold_metrics, scoring.THRESHOLD_METRICS_SQL),
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_count_per_file, words.WORD_COUNT_PER_FILE_SQL),
    (words.top_words_per_file, words.TOP_WORDS_PER_FILE_SQL),
    (words.word_file_frequency, words.WORD_FILE_FREQUENCY_SQL),
    (words.text_files_round_trip, words.TEXT_FILES_ROUND_TRIP_SQL),
    (exports.csv_export_ingest, exports.CSV_EXPORT_INGEST_SQL),
    (exports.export_ingest_report, exports.EXPORT_INGEST_REPORT_SQL),
    (exports.export_inferred_types, exports.EXPORT_INFERRED_TYPES_SQL),
    (exports.csv_round_trip, exports.CSV_ROUND_TRIP_SQL),
    (revisions.dedup_revisions, revisions.DEDUP_REVISIONS_SQL),
    (revisions.latest_disposition, revisions.LATEST_DISPOSITION_SQL),
    (revisions.apply_latest_revisions, revisions.APPLY_LATEST_REVISIONS_SQL),
    (revisions.revision_checks, revisions.REVISION_CHECKS_SQL),
    (revisions.revision_history, revisions.REVISION_HISTORY_SQL),
    (revisions.class_counts_after_revisions, revisions.CLASS_COUNTS_AFTER_REVISIONS_SQL),
    (revisions.class_history, revisions.CLASS_HISTORY_SQL),
    (revisions.class_transitions, revisions.CLASS_TRANSITIONS_SQL),
    (neighbours.ephemeris_matches, neighbours.EPHEMERIS_MATCHES_SQL),
    (neighbours.period_ratios, neighbours.PERIOD_RATIOS_SQL),
    (feature_reports.comment_notes_by_class, feature_reports.COMMENT_NOTES_BY_CLASS_SQL),
    (neighbours.sky_neighbours, neighbours.SKY_NEIGHBOURS_SQL),
    (model.index_labels, model.INDEX_LABELS_SQL),
    (model.train_test_split, model.TRAIN_TEST_SPLIT_SQL),
    (model.fold_assignment, model.FOLD_ASSIGNMENT_SQL),
]

# SQL that names the columns surviving the cleaning of the stored tables.
STORED_ONLY = [
    (cleaning.clean_catalogue_job, cleaning.CLEAN_CATALOGUE_JOB_SQL),
    (cleaning.clean_exports_job, cleaning.CLEAN_EXPORTS_JOB_SQL),
    (cleaning.clean_revised_catalogue_job, cleaning.CLEAN_REVISED_CATALOGUE_JOB_SQL),
    (model.training_frame, model.TRAINING_FRAME_SQL),
    (model.standardize_features, model.STANDARDIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES + STORED_ONLY, ids=lambda x: getattr(x, "__name__", "sql"))
def test_small_tables(spark, small, query, sql):
    assert_matches_sql(query(spark, small), small, sql)


@pytest.mark.parametrize("query,sql", ORACLES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables(spark, data_root, query, sql):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_matches_sql(query(spark, odd), odd, sql)
