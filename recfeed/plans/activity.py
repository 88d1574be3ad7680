"""Activity filter of the training data and its audit.

A user is active with at least four training rows. The filtered training
set keeps all rows of active users; the filtered test set keeps the test
rows of users active in training. Counts come from per-user aggregates, so
the audit reads each input once per table it reports on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.operators.audit import metric_report
from recfeed.operators.cohorts import keep_active_users, restrict_to_active_users, user_activity
from recfeed.operators.kcore import k_core
from recfeed.operators.sketches import count_quantiles
from recfeed.operators.splits import restrict_to_users_of, users_of
from recfeed.plans.publish import publish, write_counted
from recfeed.plans.sql_views import TRAIN_ACTIVITY_CTE
from recfeed.sources import tables

MIN_ACTIVE_ROWS = 4
KCORE_MIN_ROWS = 4
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def active_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Training users with at least four rows and their row counts; the users are published one per line."""
    active = user_activity(tables.train_rows(spark, folder), min_rows=MIN_ACTIVE_ROWS)
    return publish(active, "active_user_ids", columns=["user_id"])


ACTIVE_USER_IDS_SQL = f"WITH {TRAIN_ACTIVITY_CTE} SELECT user_id, n_rows::BIGINT AS n_rows FROM train_activity WHERE n_rows >= 4"


def active_user_train(spark: SparkSession, folder: str) -> DataFrame:
    """All training rows of users with at least four training rows, published as text."""
    kept = keep_active_users(tables.train_rows(spark, folder), MIN_ACTIVE_ROWS)
    return publish(kept, "active_user_train")


ACTIVE_USER_TRAIN_SQL = f"""WITH {TRAIN_ACTIVITY_CTE}
SELECT user_id, item_id, dt FROM train_rows WHERE user_id IN (SELECT user_id FROM train_activity WHERE n_rows >= 4)"""


def active_user_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows of users active in training, published as text."""
    kept = restrict_to_active_users(tables.test_rows(spark, folder), tables.train_rows(spark, folder), MIN_ACTIVE_ROWS)
    return publish(kept, "active_user_test")


ACTIVE_USER_TEST_SQL = f"""WITH {TRAIN_ACTIVITY_CTE}
SELECT user_id, item_id, dt FROM test_rows WHERE user_id IN (SELECT user_id FROM train_activity WHERE n_rows >= 4)"""


def test_of_filtered_train_users(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows of the users present in the filtered training set."""
    filtered = keep_active_users(tables.train_rows(spark, folder), MIN_ACTIVE_ROWS)
    return restrict_to_users_of(tables.test_rows(spark, folder), filtered)


TEST_OF_FILTERED_TRAIN_USERS_SQL = ACTIVE_USER_TEST_SQL


def active_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Training users at or above the activity threshold, and below it."""
    counts = user_activity(tables.train_rows(spark, folder))
    return counts.agg(
        F.count_if(F.col("n_rows") >= MIN_ACTIVE_ROWS).alias("n_kept"),
        F.count_if(F.col("n_rows") < MIN_ACTIVE_ROWS).alias("n_dropped"),
    )


ACTIVE_USER_COUNT_SQL = f"""WITH {TRAIN_ACTIVITY_CTE}
SELECT count(*) FILTER (WHERE n_rows >= 4)::BIGINT AS n_kept, count(*) FILTER (WHERE n_rows < 4)::BIGINT AS n_dropped
FROM train_activity"""


AUDIT_METRICS = [
    "train_rows", "train_users", "train_users_kept", "train_users_dropped",
    "filtered_train_rows", "filtered_train_users", "filtered_train_users_under_4",
    "test_rows", "test_users", "filtered_test_rows", "filtered_test_users",
]


def activity_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven counts before and after the activity filter, from the written filtered sets.

    Writes the filtered training and test sets, counting their rows on the
    way, takes the numbers of users from per-user aggregates, and fails if any
    user of the filtered training set has fewer than four rows there.
    """
    train = tables.train_rows(spark, folder)
    test = tables.test_rows(spark, folder)
    filtered_train, train_rows = write_counted(keep_active_users(train, MIN_ACTIVE_ROWS), "activity_filter_audit", "train")
    filtered_test, test_rows = write_counted(restrict_to_users_of(test, filtered_train), "activity_filter_audit", "test")

    def summary(df: DataFrame, prefix: str) -> dict[str, int]:
        active = F.col("n_rows") >= MIN_ACTIVE_ROWS
        sums = F.coalesce(F.sum("n_rows"), F.lit(0)), F.count("*"), F.count_if(active), F.count_if(~active)
        names = [f"{prefix}_{part}" for part in ("rows", "users", "users_kept", "users_dropped")]
        return dict(zip(names, user_activity(df).agg(*sums).first(), strict=True))

    values = summary(train, "train") | summary(test, "test") | summary(filtered_train, "filtered_train")
    values |= {"filtered_train_rows": train_rows, "filtered_test_rows": test_rows}
    values["filtered_train_users_under_4"] = values["filtered_train_users_dropped"]
    values["filtered_test_users"] = users_of(filtered_test).count()
    if values["filtered_train_users_under_4"] != 0:
        raise RuntimeError(f"activity filter kept {values['filtered_train_users_under_4']} users under the threshold")
    return metric_report(spark, values, AUDIT_METRICS)


ACTIVITY_FILTER_AUDIT_SQL = f"""WITH {TRAIN_ACTIVITY_CTE},
ftrain AS (SELECT * FROM train_rows WHERE user_id IN (SELECT user_id FROM train_activity WHERE n_rows >= 4)),
ftrain_activity AS (SELECT user_id, count(*) AS n_rows FROM ftrain GROUP BY user_id),
ftest AS (SELECT * FROM test_rows WHERE user_id IN (SELECT user_id FROM ftrain))
SELECT * FROM (VALUES
  ('train_rows', (SELECT count(*) FROM train_rows)::BIGINT),
  ('train_users', (SELECT count(DISTINCT user_id) FROM train_rows)::BIGINT),
  ('train_users_kept', (SELECT count(*) FROM train_activity WHERE n_rows >= 4)::BIGINT),
  ('train_users_dropped', (SELECT count(*) FROM train_activity WHERE n_rows < 4)::BIGINT),
  ('filtered_train_rows', (SELECT count(*) FROM ftrain)::BIGINT),
  ('filtered_train_users', (SELECT count(DISTINCT user_id) FROM ftrain)::BIGINT),
  ('filtered_train_users_under_4', (SELECT count(*) FROM ftrain_activity WHERE n_rows < 4)::BIGINT),
  ('test_rows', (SELECT count(*) FROM test_rows)::BIGINT),
  ('test_users', (SELECT count(DISTINCT user_id) FROM test_rows)::BIGINT),
  ('filtered_test_rows', (SELECT count(*) FROM ftest)::BIGINT),
  ('filtered_test_users', (SELECT count(DISTINCT user_id) FROM ftest)::BIGINT)
) AS t(metric, value)"""


def train_activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many users have each number of training rows."""
    counts = user_activity(tables.train_rows(spark, folder))
    return counts.groupBy("n_rows").agg(F.count(F.lit(1)).alias("n_users"))


TRAIN_ACTIVITY_HISTOGRAM_SQL = f"""WITH {TRAIN_ACTIVITY_CTE}
SELECT n_rows::BIGINT AS n_rows, count(*)::BIGINT AS n_users FROM train_activity GROUP BY n_rows"""


def train_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of training rows per user (exact, from the histogram of per-user row counts)."""
    counts = user_activity(tables.train_rows(spark, folder))
    return count_quantiles(counts, "n_rows", QUANTILES)


TRAIN_ACTIVITY_QUANTILES_SQL = f"""WITH {TRAIN_ACTIVITY_CTE},
ranked AS (SELECT n_rows, cume_dist() OVER (ORDER BY n_rows) AS share FROM train_activity),
ps AS (SELECT unnest([0.5, 0.9, 0.99, 0.999]) AS p)
SELECT p::DOUBLE AS p, (SELECT min(n_rows) FROM ranked WHERE share >= p)::BIGINT AS n_rows_at FROM ps"""


def train_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products of the training interactions with their rows and users."""
    train = tables.train_rows(spark, folder).where(F.col("item_id").isNotNull())
    return train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"))


TRAIN_DISTINCT_ITEMS_SQL = """SELECT item_id, count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_users
FROM train_rows WHERE item_id IS NOT NULL GROUP BY item_id"""


def sorted_train_export(spark: SparkSession, folder: str) -> DataFrame:
    """The training set sorted by user as text, published as user,item,dt lines in part order."""
    return publish(tables.train_rows(spark, folder), "sorted_train_export", sort_by="user_id")


SORTED_TRAIN_EXPORT_SQL = "SELECT user_id, item_id, dt FROM train_rows"


def sorted_test_export(spark: SparkSession, folder: str) -> DataFrame:
    """The test set sorted by user as text, published as user,item,dt lines in part order."""
    return publish(tables.test_rows(spark, folder), "sorted_test_export", sort_by="user_id")


SORTED_TEST_EXPORT_SQL = "SELECT user_id, item_id, dt FROM test_rows"


def train_kcore(spark: SparkSession, folder: str) -> DataFrame:
    """The largest set of training rows in which every user and every product has at least four rows."""
    train = tables.train_rows(spark, folder).where(F.col("item_id").isNotNull())
    return k_core(train, KCORE_MIN_ROWS, job="train_kcore")


TRAIN_KCORE_SQL = """WITH RECURSIVE core(step, n, user_id, item_id, dt) AS (
  SELECT 0, count(*) OVER (), user_id, item_id, dt FROM train_rows WHERE item_id IS NOT NULL
  UNION ALL
  SELECT step, n_new, user_id, item_id, dt FROM (
    SELECT c.step + 1 AS step, count(*) OVER () AS n_new, c.n, c.user_id, c.item_id, c.dt FROM core c
    WHERE c.user_id IN (SELECT user_id FROM core GROUP BY user_id HAVING count(*) >= 4)
      AND c.item_id IN (SELECT item_id FROM core GROUP BY item_id HAVING count(*) >= 4)
  ) pruned
  WHERE n_new < n
),
last AS (SELECT user_id, item_id, dt FROM core WHERE step = (SELECT max(step) FROM core))
SELECT user_id, item_id, dt FROM last
WHERE NOT EXISTS (SELECT 1 FROM last GROUP BY user_id HAVING count(*) < 4)
  AND NOT EXISTS (SELECT 1 FROM last GROUP BY item_id HAVING count(*) < 4)"""
