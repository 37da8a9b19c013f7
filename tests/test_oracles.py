"""Every job with a reference SQL statement returns the statement's rows."""

import pytest

from myceliq.plans import catalog, datasets, predictions, retraining, runs
from myceliq.streaming import feedback, serving
from tests.compare import assert_same_rows, duckdb_result

# Job and the SQL stating its result, per query name.
CASES = {
    "class_coverage": (retraining.class_coverage, retraining.CLASS_COVERAGE_SQL),
    "feedback_counts": (retraining.feedback_counts, retraining.FEEDBACK_COUNTS_SQL),
    "readiness_gates": (retraining.readiness_gates, retraining.READINESS_GATES_SQL),
    "retrain_queue": (retraining.retrain_queue, retraining.RETRAIN_QUEUE_SQL),
    "feedback_classes": (retraining.feedback_classes, retraining.FEEDBACK_CLASSES_SQL),
    "model_info": (catalog.model_info, catalog.MODEL_INFO_SQL),
    "select_images": (catalog.select_images, catalog.SELECT_IMAGES_SQL),
    "lookup_models": (catalog.lookup_models, catalog.LOOKUP_MODELS_SQL),
    "model_history": (catalog.model_history, catalog.MODEL_HISTORY_SQL),
    "plan_clone_names": (catalog.plan_clone_names, catalog.PLAN_CLONE_NAMES_SQL),
    "emission_daily_report": (runs.emission_daily_report, runs.EMISSION_DAILY_REPORT_SQL),
    "production_runs": (runs.production_runs, runs.PRODUCTION_RUNS_SQL),
    "best_epochs": (runs.best_epochs, runs.BEST_EPOCHS_SQL),
    "early_stop": (runs.early_stop, runs.EARLY_STOP_SQL),
    "dedupe_labels": (datasets.dedupe_labels, datasets.DEDUPE_LABELS_SQL),
    "convert_boxes": (datasets.convert_boxes, datasets.CONVERT_BOXES_SQL),
    "letterbox_plan": (datasets.letterbox_plan, datasets.LETTERBOX_PLAN_SQL),
    "image_listing": (datasets.image_listing, datasets.IMAGE_LISTING_SQL),
    "flatten_names": (datasets.flatten_names, datasets.FLATTEN_NAMES_SQL),
    "label_histograms": (datasets.label_histograms, datasets.LABEL_HISTOGRAMS_SQL),
    "class_weights": (datasets.class_weights, datasets.CLASS_WEIGHTS_SQL),
    "dataset_audit": (datasets.dataset_audit, datasets.DATASET_AUDIT_SQL),
    "anchor_fit": (datasets.anchor_fit, datasets.ANCHOR_FIT_SQL),
    "extract_crops": (datasets.extract_crops, datasets.EXTRACT_CROPS_SQL),
    "standardize_images": (datasets.standardize_images, datasets.STANDARDIZE_IMAGES_SQL),
    "polygon_bounds": (datasets.polygon_bounds, datasets.POLYGON_BOUNDS_SQL),
    "top_classes": (predictions.top_classes, predictions.TOP_CLASSES_SQL),
    "dataset_stats": (datasets.dataset_stats, datasets.DATASET_STATS_SQL),
    "register_classes": (catalog.register_classes, catalog.REGISTER_CLASSES_SQL),
    "update_models": (runs.update_models, runs.UPDATE_MODELS_SQL),
    "latest_class_metrics": (retraining.latest_class_metrics, retraining.LATEST_CLASS_METRICS_SQL),
    "route_table_refresh": (runs.route_table_refresh, runs.ROUTE_TABLE_REFRESH_SQL),
    "pair_label_files": (datasets.pair_label_files, datasets.PAIR_LABEL_FILES_SQL),
    "filter_labels": (datasets.filter_labels, datasets.FILTER_LABELS_SQL),
    "priority_classes": (retraining.priority_classes, retraining.PRIORITY_CLASSES_SQL),
    "box_overlap_join": (datasets.box_overlap_join, datasets.BOX_OVERLAP_JOIN_SQL),
    "resample_polygons": (datasets.resample_polygons, datasets.RESAMPLE_POLYGONS_SQL),
    "batch_close": (retraining.batch_close, retraining.BATCH_CLOSE_SQL),
    "daily_retrain_decision": (retraining.retrain_decisions, retraining.DAILY_RETRAIN_DECISION_SQL),
    "catalog_upsert": (catalog.catalog_upsert, catalog.CATALOG_UPSERT_SQL),
    "feedback_file_routes": (catalog.feedback_file_routes, catalog.FEEDBACK_FILE_ROUTES_SQL),
    "register_usecases": (catalog.register_usecases, catalog.REGISTER_USECASES_SQL),
    "assign_classes": (catalog.assign_classes, catalog.ASSIGN_CLASSES_SQL),
    "assign_targets": (datasets.assign_targets, datasets.ASSIGN_TARGETS_SQL),
    "clone_images": (catalog.clone_images, catalog.CLONE_IMAGES_SQL),
    "stream_emissions": (serving.stream_emissions, serving.STREAM_EMISSIONS_SQL),
    "select_candidates": (predictions.select_candidates, predictions.SELECT_CANDIDATES_SQL),
    "feedback_audit": (catalog.feedback_audit, catalog.FEEDBACK_AUDIT_SQL),
    "retrain_pending_batch": (retraining.retrain_pending_batch, retraining.RETRAIN_PENDING_BATCH_SQL),
    "rejected_requests": (predictions.rejected_requests, predictions.REJECTED_REQUESTS_SQL),
    "image_audit": (datasets.image_audit, datasets.IMAGE_AUDIT_SQL),
    "aspect_batches": (datasets.aspect_batches, datasets.ASPECT_BATCHES_SQL),
    "remap_label_files": (catalog.remap_label_files, catalog.REMAP_LABEL_FILES_SQL),
    "rejected_label_files": (catalog.rejected_label_files, catalog.REJECTED_LABEL_FILES_SQL),
    "class_dictionary": (catalog.class_dictionary, catalog.CLASS_DICTIONARY_SQL),
    "feedback_ingest_stream": (feedback.feedback_ingest_stream, feedback.FEEDBACK_INGEST_STREAM_SQL),
    "latest_feedback_per_image": (feedback.latest_feedback_per_image, feedback.LATEST_FEEDBACK_PER_IMAGE_SQL),
    "feedback_backlog_stream": (feedback.feedback_backlog_stream, feedback.FEEDBACK_BACKLOG_STREAM_SQL),
    "clip_boxes": (predictions.clip_boxes, predictions.CLIP_BOXES_SQL),
    "route_requests": (predictions.route_requests, predictions.ROUTE_REQUESTS_SQL),
    "restore_dataset": (datasets.restore_dataset, datasets.RESTORE_DATASET_SQL),
    "training_footprint": (runs.training_footprint, runs.TRAINING_FOOTPRINT_SQL),
    "nightly_retraining": (retraining.nightly_retraining, retraining.NIGHTLY_RETRAINING_SQL),
    "promote_models": (runs.promote_models, runs.PROMOTE_MODELS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    job, sql = CASES[name]
    actual = job(spark, root).toPandas()
    expected = duckdb_result(root, sql)
    assert_same_rows(actual, expected)
