"""The model's training table, its leaks, and the inputs as files that training can start from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeed.operators.features import MODEL_FEATURE_SELECTOR, item_vector_table, raw_positions, select_user_features
from recfeed.operators.parse import LABEL_KEY_FIELD, label_fields, split_key_payload
from recfeed.plans.alignment import aligned_split
from recfeed.plans.catalog import catalog
from recfeed.plans.profiles import latest_profiles
from recfeed.plans.publish import write_table, write_text
from recfeed.plans.sql_views import ALIGNED_CTE, CATALOG_CTE, LABEL_FIELDS_CTE, VECTOR_TABLE_CTE
from recfeed.sources import tables
from recfeed.sources.storage import cut_lineage
from recfeed.sources.text import read_delimited, read_key_list

FEATURE_FIELDS = ", ".join(f"fields[{r + 1}]" for r in raw_positions(MODEL_FEATURE_SELECTOR, [0, LABEL_KEY_FIELD]))


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every aligned training row with its subscriber's profile features and its product's vector."""
    train, _ = aligned_split(spark, folder)
    profiles = select_user_features(label_fields(latest_profiles(tables.user_labels(spark, folder))))
    vectors = item_vector_table(tables.item_vectors(spark, folder))
    features, vectors = cut_lineage(profiles, "training_features"), cut_lineage(vectors, "training_vectors")
    rows = train.join(features, on="user_id", how="left").join(vectors, on="item_id", how="left")
    return write_table(rows.select("user_id", "item_id", "dt", "features", "vec"), "training_examples")


TRAINING_EXAMPLES_SQL = f"""WITH {ALIGNED_CTE}, {LABEL_FIELDS_CTE}, {VECTOR_TABLE_CTE},
profiles AS (
  SELECT fields[51] AS user_id, [{FEATURE_FIELDS}] AS features,
         row_number() OVER (PARTITION BY fields[51] ORDER BY fields[1] DESC, line DESC) AS n
  FROM label_fields WHERE fields[51] IS NOT NULL)
SELECT t.user_id, t.item_id, t.dt, p.features, v.vec
FROM aligned_train t LEFT JOIN profiles p ON p.user_id = t.user_id AND p.n = 1 LEFT JOIN vector_table v ON v.item_id = t.item_id"""


def split_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned training rows that give away the user's test row: its product, or a date not before it."""
    train, test = aligned_split(spark, folder)
    first = test.groupBy("user_id").agg(F.min("dt").alias("first_dt"))
    pairs = test.where(F.col("item_id").isNotNull()).select("user_id", "item_id", F.lit(True).alias("same")).distinct()
    first, pairs = cut_lineage(first, "test_dates"), cut_lineage(pairs, "test_pairs")
    joined = train.join(first, on="user_id", how="left").join(pairs, on=["user_id", "item_id"], how="left")
    marked = joined.select(
        *train.columns,
        F.coalesce("same", F.lit(False)).alias("same_item"),
        F.coalesce(F.col("dt") >= F.col("first_dt"), F.lit(False)).alias("not_before"),
    )
    return marked.where("same_item or not_before")


SPLIT_LEAKS_SQL = f"""WITH {ALIGNED_CTE},
marked AS (
  SELECT user_id, item_id, dt,
         EXISTS (SELECT 1 FROM aligned_test s WHERE s.user_id = t.user_id AND s.item_id = t.item_id) AS same_item,
         coalesce(dt >= (SELECT min(s.dt) FROM aligned_test s WHERE s.user_id = t.user_id), false) AS not_before
  FROM aligned_train t)
SELECT * FROM marked WHERE same_item OR not_before"""


def published_inputs_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model inputs as text and load them back: dataset, record_key, payload.

    The catalogue is a key list; the other files are comma-separated, with the
    first field as key. Trailing empty fields do not survive a file.
    """
    job = "published_inputs_reload"
    train, test = aligned_split(spark, folder)
    datasets = {
        "train": train,
        "test": test,
        "candidates": tables.candidate_lists(spark, folder),
        "features": select_user_features(label_fields(tables.user_labels(spark, folder))),
    }
    # A key list is not split, so a code may hold a comma; a character that no line holds stands as its separator.
    keys = read_key_list(spark, write_text(catalog(spark, folder), job, "catalogue", sep="\n"), "record_key")
    loaded = [keys.select(F.lit("catalogue").alias("dataset"), "record_key", F.array().cast("array<string>").alias("payload"))]
    for name, rows in datasets.items():
        records = split_key_payload(read_delimited(spark, write_text(rows, job, name)), key="record_key")
        loaded.append(records.select(F.lit(name).alias("dataset"), F.coalesce("record_key", F.lit("")).alias("record_key"), "payload"))
    return reduce(DataFrame.unionByName, loaded)


PUBLISHED_INPUTS_RELOAD_SQL = f"""WITH {ALIGNED_CTE}, {CATALOG_CTE}, {LABEL_FIELDS_CTE},
lines AS (
  SELECT 'train' AS dataset, concat_ws(',', coalesce(user_id, ''), coalesce(item_id, ''), coalesce(dt::VARCHAR, '')) AS line FROM aligned_train
  UNION ALL SELECT 'test', concat_ws(',', coalesce(user_id, ''), coalesce(item_id, ''), coalesce(dt::VARCHAR, '')) FROM aligned_test
  UNION ALL SELECT 'candidates', array_to_string(list_transform(list_prepend(user_id, items), lambda x: coalesce(x, '')), ',') FROM candidate_lists
  UNION ALL SELECT 'features', array_to_string(list_transform(list_prepend(fields[51], [{FEATURE_FIELDS}]), lambda x: coalesce(x, '')), ',') FROM label_fields),
split AS (SELECT dataset, string_split(rtrim(line, ','), ',') AS f FROM lines)
SELECT 'catalogue' AS dataset, item_id AS record_key, []::VARCHAR[] AS payload FROM catalog
UNION ALL SELECT dataset, f[1], f[2:] FROM split"""
