"""Train and test alignment jobs.

The aligned split keeps users with at least two training rows who also have
test rows; both sides then hold exactly the same users. Audits and the
consistency check read the written aligned sets.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from recfeed.operators.audit import metric_report
from recfeed.operators.cohorts import exclude_users
from recfeed.operators.splits import (
    align_train_test,
    common_users as common_user_keys,
    keep_common_users,
    split_consistency,
    users_missing_from,
    users_of,
)
from recfeed.plans.publish import fail_if_any, publish, write_counted
from recfeed.plans.sql_views import ALIGNED_CTE
from recfeed.sources import tables
from recfeed.sources.storage import cut_lineage

MIN_TRAIN_ROWS = 2
# The operator's own test subscriber, removed from the aligned training set by default.
DEFAULT_EXCLUDED_USERS = ("10999999999",)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.train_rows(spark, folder), tables.test_rows(spark, folder)


def common_users(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers present in both the training and the test set."""
    train, test = _inputs(spark, folder)
    return common_user_keys(train, test)


COMMON_USERS_SQL = "SELECT DISTINCT user_id FROM train_rows WHERE user_id IN (SELECT user_id FROM test_rows)"


def common_user_train(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of users who also have test rows, published as text."""
    train, test = _inputs(spark, folder)
    kept, _ = keep_common_users(train, test)
    return publish(kept, "common_user_train")


COMMON_USER_TRAIN_SQL = "SELECT user_id, item_id, dt FROM train_rows WHERE user_id IN (SELECT user_id FROM test_rows)"


def common_user_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows of users who also have training rows, published as text."""
    train, test = _inputs(spark, folder)
    _, kept = keep_common_users(train, test)
    return publish(kept, "common_user_test")


COMMON_USER_TEST_SQL = "SELECT user_id, item_id, dt FROM test_rows WHERE user_id IN (SELECT user_id FROM train_rows)"


def aligned_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    train, test = _inputs(spark, folder)
    return align_train_test(train, test, MIN_TRAIN_ROWS)


def aligned_train(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of users with test rows and at least two training rows, published as text."""
    train, _ = aligned_split(spark, folder)
    return publish(train, "aligned_train")


ALIGNED_TRAIN_SQL = f"WITH {ALIGNED_CTE} SELECT * FROM aligned_train"


def aligned_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows of exactly the aligned training users, published sorted by user."""
    _, test = aligned_split(spark, folder)
    return publish(test, "aligned_test", sort_by="user_id")


ALIGNED_TEST_SQL = f"WITH {ALIGNED_CTE} SELECT * FROM aligned_test"


def aligned_split_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Users found in only one side of the aligned split; the job fails if there is any."""
    train, test = aligned_split(spark, folder)
    defects = split_consistency(train, test)
    fail_if_any(defects, "aligned split holds users on one side only")
    return defects


ALIGNED_SPLIT_CONSISTENCY_SQL = f"""WITH {ALIGNED_CTE}
SELECT DISTINCT user_id, 'train_only' AS side FROM aligned_train WHERE user_id NOT IN (SELECT user_id FROM aligned_test)
UNION ALL
SELECT DISTINCT user_id, 'test_only' AS side FROM aligned_test WHERE user_id NOT IN (SELECT user_id FROM aligned_train)"""

ALIGNED_AUDIT_METRICS = [
    "train_users", "test_users", "common_users",
    "common_train_rows", "common_train_users", "common_test_rows", "common_test_users",
    "aligned_train_rows", "aligned_train_users", "aligned_test_rows", "aligned_test_users",
]


def aligned_split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that check the common-user and aligned splits, from their written sets.

    Writes the common-user and aligned train and test sets, fails if the
    aligned sets do not hold the same users, and returns one row per count.
    Rows are counted while they are written, and each set is read once for its users.
    """
    job = "aligned_split_audit"
    train, test = _inputs(spark, folder)
    users = {"train": cut_lineage(users_of(train), job), "test": cut_lineage(users_of(test), job)}
    values = {"common_users": common_user_keys(users["train"], users["test"]).count()}
    sets = dict(zip(["common_train", "common_test"], keep_common_users(train, test), strict=True))
    sets |= zip(["aligned_train", "aligned_test"], align_train_test(train, test, MIN_TRAIN_ROWS), strict=True)
    for name, rows in sets.items():
        table, values[f"{name}_rows"] = write_counted(rows, job, name)
        users[name] = cut_lineage(users_of(table), job)
    fail_if_any(split_consistency(users["aligned_train"], users["aligned_test"]), "aligned split holds users on one side only")
    values |= {f"{name}_users": keys.count() for name, keys in users.items()}
    return metric_report(spark, values, ALIGNED_AUDIT_METRICS)


ALIGNED_SPLIT_AUDIT_SQL = f"""WITH {ALIGNED_CTE},
ctrain AS (SELECT * FROM train_rows WHERE user_id IN (SELECT user_id FROM test_rows)),
ctest AS (SELECT * FROM test_rows WHERE user_id IN (SELECT user_id FROM train_rows))
SELECT * FROM (VALUES
  ('train_users', (SELECT count(DISTINCT user_id) FROM train_rows)::BIGINT),
  ('test_users', (SELECT count(DISTINCT user_id) FROM test_rows)::BIGINT),
  ('common_users', (SELECT count(DISTINCT user_id) FROM ctrain)::BIGINT),
  ('common_train_rows', (SELECT count(*) FROM ctrain)::BIGINT),
  ('common_train_users', (SELECT count(DISTINCT user_id) FROM ctrain)::BIGINT),
  ('common_test_rows', (SELECT count(*) FROM ctest)::BIGINT),
  ('common_test_users', (SELECT count(DISTINCT user_id) FROM ctest)::BIGINT),
  ('aligned_train_rows', (SELECT count(*) FROM aligned_train)::BIGINT),
  ('aligned_train_users', (SELECT count(DISTINCT user_id) FROM aligned_train)::BIGINT),
  ('aligned_test_rows', (SELECT count(*) FROM aligned_test)::BIGINT),
  ('aligned_test_users', (SELECT count(DISTINCT user_id) FROM aligned_test)::BIGINT)
) AS t(metric, value)"""


def train_users_missing_from_test(spark: SparkSession, folder: str) -> DataFrame:
    """Training users with no test row."""
    train, test = _inputs(spark, folder)
    return users_missing_from(train, test)


TRAIN_USERS_MISSING_FROM_TEST_SQL = "SELECT DISTINCT user_id FROM train_rows WHERE user_id NOT IN (SELECT user_id FROM test_rows)"


def test_users_missing_from_train(spark: SparkSession, folder: str) -> DataFrame:
    """Test users with no training row."""
    train, test = _inputs(spark, folder)
    return users_missing_from(test, train)


TEST_USERS_MISSING_FROM_TRAIN_SQL = "SELECT DISTINCT user_id FROM test_rows WHERE user_id NOT IN (SELECT user_id FROM train_rows)"


def excluded_user_train(spark: SparkSession, folder: str, excluded: Iterable[str] = DEFAULT_EXCLUDED_USERS) -> DataFrame:
    """The aligned training set without the listed subscribers, published sorted by user."""
    train, _ = aligned_split(spark, folder)
    return publish(exclude_users(train, list(excluded)), "excluded_user_train", sort_by="user_id")


EXCLUDED_USER_TRAIN_SQL = f"WITH {ALIGNED_CTE} SELECT * FROM aligned_train WHERE user_id <> '10999999999'"
