"""The batch pipelines as compositions of operators over DataFrames.

Each pipeline takes DataFrames (raw lines or typed rows) and returns a dict
of named, lazy DataFrames; writing them is a separate step (see
``recfeed.sources.text.write_delimited`` and ``recfeed.plans.publish``).
Callers that use several outputs of one pipeline should write or persist
the shared ones, since each output is its own Spark plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeed.operators.audit import metric_report
from recfeed.operators.cohorts import (
    count_users_by_activity,
    exclude_users,
    join_user_cohort,
    keep_active_users,
    restrict_to_active_users,
    rows_of_frequent_users,
    user_activity,
    users_with_few_items,
    users_with_many_items,
)
from recfeed.operators.features import MODEL_FEATURE_SELECTOR, expand_candidate_vectors, item_vector_table, select_user_features
from recfeed.operators.orders import (
    distinct_keys,
    filter_blank_item,
    filter_by_catalog,
    item_counts,
    latest_item_per_user,
    latest_per_user_item,
)
from recfeed.operators.parse import LABEL_KEY_FIELD, catalog_codes, label_fields, order_triples
from recfeed.operators.splits import (
    align_train_test,
    common_users,
    keep_common_users,
    restrict_to_users_of,
    sort_by_user,
    split_consistency,
    users_missing_from,
)


def product_popularity(raw_orders: DataFrame) -> dict[str, DataFrame]:
    """Orders per product code over raw order lines (column ``line``)."""
    return {"item_counts": item_counts(order_triples(raw_orders))}


def product_catalog(raw_products: DataFrame) -> dict[str, DataFrame]:
    """Distinct product codes of raw product lines (column ``line``)."""
    return {"catalog": distinct_keys(catalog_codes(raw_products), "item_id")}


def order_history(orders: DataFrame, catalog: DataFrame, min_rows: int = 5) -> dict[str, DataFrame]:
    """Catalogue orders collapsed per (user, item), activity of those pairs and each user's latest item."""
    catalogued = filter_by_catalog(orders.select("user_id", "item_id", "dt"), catalog)
    pairs = latest_per_user_item(catalogued)
    return {
        "catalog_orders": catalogued,
        "pairs": pairs,
        "frequent_users": user_activity(pairs, min_rows=min_rows),
        "frequent_user_count": count_users_by_activity(pairs, min_rows=min_rows),
        "frequent_user_pairs": rows_of_frequent_users(pairs, min_rows=min_rows),
        "latest_item": latest_item_per_user(pairs),
    }


def model_inputs(
    train: DataFrame,
    test: DataFrame,
    orders: DataFrame,
    user_labels: DataFrame,
    selector: Sequence[int] = MODEL_FEATURE_SELECTOR,
    min_rows: int = 4,
) -> dict[str, DataFrame]:
    """Activity filter, item cohorts, sorted copies, blank-item orders and profile features.

    ``orders`` are typed triples with a ``complete`` flag (see
    ``recfeed.operators.parse.parse_orders``) or plain triples.
    """
    present = filter_blank_item(orders, keep="present")
    complete = present.where("complete") if "complete" in orders.columns else present
    triples = complete.select("user_id", "item_id", "dt")
    many = users_with_many_items(present, min_items=5)
    few = users_with_few_items(present, max_items=3)
    return {
        "active_users": user_activity(train, min_rows=min_rows),
        "active_train": keep_active_users(train, min_rows),
        "active_test": restrict_to_active_users(test, train, min_rows),
        "many_item_users": many,
        "few_item_users": few,
        "many_item_orders": join_user_cohort(triples, many),
        "few_item_orders": join_user_cohort(triples, few.select("user_id", "items")),
        "sorted_train": sort_by_user(train),
        "sorted_test": sort_by_user(test),
        "blank_item_orders": filter_blank_item(orders, keep="blank").select("user_id", "item_id", "dt"),
        "user_features": select_user_features(label_fields(user_labels), selector, LABEL_KEY_FIELD),
    }


def activity_filter_audit(train: DataFrame, test: DataFrame, min_rows: int = 4) -> dict[str, DataFrame]:
    """Filtered train and test sets and an eleven-count report computed from them (one small job per table)."""
    filtered_train = keep_active_users(train, min_rows)
    filtered_test = restrict_to_users_of(test, filtered_train)

    def summary(df: DataFrame) -> dict[str, int]:
        row = user_activity(df).agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("rows"),
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("n_rows") >= min_rows).alias("kept"),
            F.count_if(F.col("n_rows") < min_rows).alias("under"),
        ).first()
        return {k: int(v) for k, v in row.asDict().items()}

    t, ft, s, fs = summary(train), summary(filtered_train), summary(test), summary(filtered_test)
    values = {
        "train_rows": t["rows"], "train_users": t["users"], "train_users_kept": t["kept"], "train_users_dropped": t["under"],
        "filtered_train_rows": ft["rows"], "filtered_train_users": ft["users"], "filtered_train_users_under_threshold": ft["under"],
        "test_rows": s["rows"], "test_users": s["users"], "filtered_test_rows": fs["rows"], "filtered_test_users": fs["users"],
    }
    return {"train": filtered_train, "test": filtered_test, "report": metric_report(train.sparkSession, values)}


def aligned_split(train: DataFrame, test: DataFrame, min_train_rows: int = 2, exclude: Iterable[str] = ()) -> dict[str, DataFrame]:
    """Common-user and aligned train/test sets, sorted copies without excluded users, and the consistency check."""
    common_train, common_test = keep_common_users(train, test)
    aligned_train, aligned_test = align_train_test(train, test, min_train_rows)
    excluded = list(exclude)
    return {
        "common_users": common_users(train, test),
        "common_train": common_train,
        "common_test": common_test,
        "aligned_train": aligned_train,
        "aligned_test": aligned_test,
        "sorted_train": sort_by_user(exclude_users(aligned_train, excluded)),
        "sorted_test": sort_by_user(exclude_users(aligned_test, excluded)),
        "train_users_missing_from_test": users_missing_from(train, test),
        "test_users_missing_from_train": users_missing_from(test, train),
        "inconsistent_users": split_consistency(aligned_train, aligned_test),
    }


def candidate_features(candidates: DataFrame, item_vectors: DataFrame, on_missing: str = "error") -> dict[str, DataFrame]:
    """Sorted candidate lists, the one-vector-per-item table and the expanded, sorted scoring rows."""
    table = item_vector_table(item_vectors)
    return {
        "sorted_candidates": sort_by_user(candidates),
        "item_vectors": table,
        "features": sort_by_user(expand_candidate_vectors(candidates, table, on_missing=on_missing)),
    }
