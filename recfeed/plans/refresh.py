"""Rebuild every model input from one drop of files.

Outputs, each written under ``<root>/model_input_refresh/``:

* ``active_train`` / ``active_test`` - training rows of users with four or
  more training rows, and those users' test rows;
* ``aligned_train`` / ``aligned_test`` - users with test rows and two or more
  training rows, both sides sorted by user as text;
* ``user_features`` - the model's 35 profile features of every profile line
  whose subscriber is in the aligned training set;
* ``candidate_vectors`` - every candidate list expanded into its items'
  concatenated vectors, sorted by user. Items without a vector are left out
  and counted, so one unknown product does not block the whole refresh; the
  manifest reports how many positions were skipped. Expanded lists are kept in
  ``expanded_lists``, and a later refresh expands only those that changed.

Returns a manifest: one row per output with its path, rows and users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.operators.cohorts import keep_active_users
from recfeed.operators.expansions import stored_expansions
from recfeed.operators.features import MODEL_FEATURE_SELECTOR, item_vector_table, select_user_features
from recfeed.operators.parse import LABEL_KEY_FIELD, label_fields
from recfeed.operators.splits import align_train_test, restrict_to_users_of, sort_by_user
from recfeed.plans.publish import write_table, write_text
from recfeed.sources import tables
from recfeed.sources.storage import cut_lineage, job_path

JOB = "model_input_refresh"
MIN_ACTIVE_ROWS = 4
MIN_TRAIN_ROWS = 2
MANIFEST_SCHEMA = "dataset string, path string, n_rows bigint, n_users bigint, n_skipped bigint"


def _emit(df: DataFrame, name: str, sort: bool) -> tuple[DataFrame, str]:
    table = write_table(df, JOB, f"{name}/table")
    out = sort_by_user(table) if sort else table
    write_text(out, JOB, f"{name}/text")
    return table, job_path(df.sparkSession, JOB, name)


def model_input_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered, aligned and sorted train and test sets, user features and candidate vectors."""
    train = tables.train_rows(spark, folder)
    test = tables.test_rows(spark, folder)
    results: list[tuple[str, DataFrame, str, Column | None]] = []

    active_train, p = _emit(keep_active_users(train, MIN_ACTIVE_ROWS), "active_train", sort=True)
    results.append(("active_train", active_train, p, None))
    active_test, p = _emit(restrict_to_users_of(test, active_train), "active_test", sort=True)
    results.append(("active_test", active_test, p, None))

    al_train, al_test = align_train_test(train, test, MIN_TRAIN_ROWS)
    al_train, p = _emit(al_train, "aligned_train", sort=True)
    results.append(("aligned_train", al_train, p, None))
    al_test, p = _emit(al_test, "aligned_test", sort=True)
    results.append(("aligned_test", al_test, p, None))

    profiles = select_user_features(label_fields(tables.user_labels(spark, folder)), MODEL_FEATURE_SELECTOR, LABEL_KEY_FIELD)
    features, p = _emit(restrict_to_users_of(profiles, al_train), "user_features", sort=True)
    results.append(("user_features", features, p, None))

    vectors = cut_lineage(item_vector_table(tables.item_vectors(spark, folder)), JOB)
    expanded = stored_expansions(tables.candidate_lists(spark, folder), vectors, job_path(spark, JOB, "expanded_lists"))
    scoring = write_table(expanded, JOB, "candidate_vectors/table")
    write_text(sort_by_user(scoring.select("user_id", "features")), JOB, "candidate_vectors/text")
    results.append(("candidate_vectors", scoring, job_path(spark, JOB, "candidate_vectors"), F.sum("n_missing")))

    rows = []
    for name, df, path, skipped in results:
        aggs = [F.count(F.lit(1)).alias("r"), F.count_distinct("user_id").alias("u")]
        aggs.append((skipped if skipped is not None else F.lit(0)).cast("bigint").alias("s"))
        r = df.agg(*aggs).first()
        rows.append((name, path, int(r["r"]), int(r["u"]), int(r["s"] or 0)))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
