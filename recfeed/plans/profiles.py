"""Subscriber profile jobs: positional fields, the model's 35 features and profile audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.functions.fields import field, split_fields
from recfeed.operators.cohorts import exclude_users, user_activity
from recfeed.operators.features import MODEL_FEATURE_SELECTOR, raw_positions, select_user_features
from recfeed.operators.orders import latest_item_per_user
from recfeed.operators.parse import LABEL_KEY_FIELD, label_fields, label_users
from recfeed.plans.alignment import aligned_split
from recfeed.plans.publish import publish
from recfeed.plans.sql_views import ALIGNED_CTE, LABEL_FIELDS_CTE
from recfeed.sources import tables
from recfeed.sources.storage import staged_table


def latest_profiles(user_labels: DataFrame) -> DataFrame:
    """One profile line per subscriber: the one with the greatest snapshot date, then the greatest text."""
    users = label_users(user_labels).where(F.col("user_id").isNotNull())
    snapshot = F.coalesce(field(split_fields("line", ",", 2), 0), F.lit(""))
    return users.groupBy("user_id").agg(F.max(F.struct(snapshot.alias("snapshot"), "line")).alias("best")).select("best.line")


def user_label_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile line split into positional fields, with its subscriber (field 50)."""
    return label_fields(tables.user_labels(spark, folder))


USER_LABEL_FIELDS_SQL = f"""WITH {LABEL_FIELDS_CTE}
SELECT fields[51] AS user_id, len(fields)::INTEGER AS n_fields, fields FROM label_fields"""


def user_feature_records(spark: SparkSession, folder: str) -> DataFrame:
    """The model's 35 features per profile line, published as user then features."""
    records = select_user_features(label_fields(tables.user_labels(spark, folder)), MODEL_FEATURE_SELECTOR, LABEL_KEY_FIELD)
    return publish(records, "user_feature_records")


def _feature_sql() -> str:
    picks = ", ".join(f"fields[{r + 1}]" for r in raw_positions(MODEL_FEATURE_SELECTOR, [0, LABEL_KEY_FIELD]))
    return f"WITH {LABEL_FIELDS_CTE} SELECT fields[51] AS user_id, [{picks}] AS features FROM label_fields"


USER_FEATURE_RECORDS_SQL = _feature_sql()


def user_profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers with more than one profile line: lines and distinct line texts."""
    users = label_users(tables.user_labels(spark, folder)).where(F.col("user_id").isNotNull())
    per_line = users.groupBy("user_id", F.unhex(F.sha2("line", 256)).alias("digest")).agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_line.groupBy("user_id").agg(F.sum("_n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct"))
    return per_user.where(F.col("n_lines") >= 2)


USER_PROFILE_DUPLICATES_SQL = f"""WITH {LABEL_FIELDS_CTE}
SELECT fields[51] AS user_id, count(*)::BIGINT AS n_lines, count(DISTINCT line)::BIGINT AS n_distinct
FROM label_fields WHERE fields[51] IS NOT NULL GROUP BY fields[51] HAVING count(*) >= 2"""


def users_without_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned training users with no profile line, with their aligned training rows."""
    train, _ = aligned_split(spark, folder)
    counts = user_activity(train).withColumnRenamed("n_rows", "n_train_rows")
    return exclude_users(counts, label_users(tables.user_labels(spark, folder)))


USERS_WITHOUT_FEATURES_SQL = f"""WITH {ALIGNED_CTE}, {LABEL_FIELDS_CTE}
SELECT user_id, count(*)::BIGINT AS n_train_rows FROM aligned_train
WHERE user_id NOT IN (SELECT fields[51] FROM label_fields WHERE fields[51] IS NOT NULL)
GROUP BY user_id"""


def profile_feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the model's 35 profile features, how many aligned training users have it filled.

    ``position`` is the feature's 1-based place in the model input and
    ``selector`` its selector entry. ``n_users`` counts the distinct users of
    the aligned training set; ``n_filled`` those with at least one profile
    line whose value is present and not empty; ``share`` = n_filled / n_users.
    """
    train, _ = aligned_split(spark, folder)
    users = train.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    n_users = users.count()
    records = select_user_features(label_fields(tables.user_labels(spark, folder)), MODEL_FEATURE_SELECTOR, LABEL_KEY_FIELD)
    aligned = records.join(users, on="user_id", how="left_semi")
    filled = aligned.select("user_id", F.posexplode("features").alias("_pos", "_v")).where(
        F.col("_v").isNotNull() & (F.col("_v") != "")
    )
    per_position = filled.select("user_id", "_pos").distinct().groupBy("_pos").agg(F.count(F.lit(1)).alias("n_filled"))
    positions = spark.createDataFrame(list(enumerate(MODEL_FEATURE_SELECTOR)), "_pos int, selector int")
    counts = positions.join(per_position, on="_pos", how="left")
    n_filled = F.coalesce(F.col("n_filled"), F.lit(0))
    return counts.select(
        (F.col("_pos") + 1).cast("int").alias("position"),
        "selector",
        F.lit(n_users).cast("bigint").alias("n_users"),
        n_filled.cast("bigint").alias("n_filled"),
        F.when(F.lit(n_users) > 0, n_filled / F.lit(n_users)).alias("share"),
    )


def _coverage_sql() -> str:
    picks = ", ".join(f"fields[{r + 1}]" for r in raw_positions(MODEL_FEATURE_SELECTOR, [0, LABEL_KEY_FIELD]))
    selector = ", ".join(str(v) for v in MODEL_FEATURE_SELECTOR)
    return f"""WITH {ALIGNED_CTE}, {LABEL_FIELDS_CTE},
users AS (SELECT DISTINCT user_id FROM aligned_train),
records AS (SELECT fields[51] AS user_id, [{picks}] AS features FROM label_fields),
aligned AS (SELECT * FROM records WHERE user_id IN (SELECT user_id FROM users)),
filled AS (SELECT DISTINCT user_id, i AS pos FROM aligned, range(1, 36) t(i)
           WHERE features[i] IS NOT NULL AND features[i] <> ''),
positions AS (SELECT i AS pos, [{selector}][i] AS selector FROM range(1, 36) t(i))
SELECT p.pos::INTEGER AS position, p.selector::INTEGER AS selector,
       (SELECT count(*) FROM users)::BIGINT AS n_users,
       count(f.user_id)::BIGINT AS n_filled,
       CASE WHEN (SELECT count(*) FROM users) > 0
            THEN count(f.user_id) / (SELECT count(*) FROM users) END AS share
FROM positions p LEFT JOIN filled f ON f.pos = p.pos
GROUP BY p.pos, p.selector"""


PROFILE_FEATURE_COVERAGE_SQL = _coverage_sql()


#: Profile positions once the snapshot date and the subscriber number are removed.
ATTRIBUTES = 258


def profile_attribute_association(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each profile attribute goes with the product that a subscriber ordered last.

    Returns position, n_values, association and whether the model uses the
    attribute. The association is the chi-square statistic of value against
    product per user, less what chance alone would give.
    """
    job = "profile_attribute_association"
    train = tables.train_rows(spark, folder).where(F.col("item_id").isNotNull())
    products = staged_table(latest_item_per_user(train).select("user_id", "item_id"), job)
    fields = label_fields(latest_profiles(tables.user_labels(spark, folder)))
    raws = raw_positions(range(1, ATTRIBUTES + 1), [0, LABEL_KEY_FIELD])
    values = F.array(*[F.coalesce(field("fields", r), F.lit("")) for r in raws])
    users = staged_table(fields.select("user_id", values.alias("values")).join(products, "user_id").select("item_id", "values"), job)
    per_product = staged_table(users.groupBy("item_id").agg(F.count("*").alias("n_product")), job)
    n, c = per_product.agg(F.coalesce(F.sum("n_product"), F.lit(0)), F.count("*")).first()

    cells = users.select("item_id", F.posexplode("values").alias("at", "value")).groupBy("at", "value", "item_id").agg(F.count("*").alias("n"))
    per_value = cells.join(per_product, "item_id").groupBy("at", "value").agg((F.sum(F.col("n") * F.col("n") / F.col("n_product")) / F.sum("n")).alias("share"))
    found = per_value.groupBy((F.col("at") + 1).alias("position")).agg(F.count("*").alias("r"), F.sum("share").alias("shares"))
    r = F.coalesce("r", F.lit(0))
    beyond_chance = F.col("shares") - 1 - (r - 1) * (c - 1) / max(n - 1, 1)
    trivial = r.isin(0, 1, n) | F.lit(c in (0, 1, n))
    return spark.range(1, ATTRIBUTES + 1).select(F.col("id").cast("int").alias("position")).join(found, "position", "left").select(
        "position",
        r.alias("n_values"),
        F.when(trivial, 0.0).otherwise(beyond_chance).alias("association"),
        F.col("position").isin(*MODEL_FEATURE_SELECTOR).alias("selected"),
    )


PROFILE_ATTRIBUTE_ASSOCIATION_SQL = f"""WITH {LABEL_FIELDS_CTE},
profiles AS (
  SELECT fields[51] AS user_id, fields, row_number() OVER (PARTITION BY fields[51] ORDER BY fields[1] DESC, line DESC) AS place
  FROM label_fields WHERE fields[51] IS NOT NULL),
latest AS (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY dt DESC NULLS LAST, item_id DESC) AS place
  FROM train_rows WHERE item_id IS NOT NULL),
users AS (SELECT l.item_id, p.fields FROM latest l JOIN profiles p ON p.user_id = l.user_id WHERE l.place = 1 AND p.place = 1),
vals AS (
  SELECT position, item_id, coalesce(fields[position + CASE WHEN position < 50 THEN 1 ELSE 2 END], '') AS value
  FROM users, range(1, 259) t(position)),
cells AS (SELECT position, value, item_id, count(*)::DOUBLE AS o FROM vals GROUP BY ALL),
rows AS (SELECT position, value, sum(o) AS a FROM cells GROUP BY ALL),
cols AS (SELECT item_id, count(*)::DOUBLE AS b FROM users GROUP BY ALL),
total AS (SELECT sum(b) AS n, count(*) AS c FROM cols),
-- Empty cells add their expected number, which the term n * 1 stands for.
chi AS (SELECT position, sum((o - a * b / n) ** 2 / (a * b / n) - a * b / n) + any_value(n) AS x
        FROM cells JOIN rows USING (position, value) JOIN cols USING (item_id), total GROUP BY position),
sizes AS (SELECT position, count(*) AS r FROM rows GROUP BY position)
SELECT position::INTEGER AS position, r AS n_values,
       CASE WHEN r IN (1, n) OR c IN (1, n) THEN 0 ELSE x / n - (r - 1) * (c - 1) / (n - 1) END::DOUBLE AS association,
       position IN {tuple(MODEL_FEATURE_SELECTOR)} AS selected
FROM chi JOIN sizes USING (position), total"""
