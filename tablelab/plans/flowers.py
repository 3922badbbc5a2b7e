"""Flower photographs: the most probable categories under each model, and an audit against the true ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table

TOP = 5


def top_items(scores: Column, classes: Column, names: Column, k: int) -> Column:
    """The ``k`` highest scores with their category and name, ties by earlier place.

    Scores that are null or have no category at their place are left out.
    """
    items = F.transform(scores, lambda s, i: F.struct((-s).alias("minus"), i.alias("place"),
                                                      F.get(classes, i).alias("category"), F.get(names, i).alias("name")))
    known = F.filter(items, lambda x: x["minus"].isNotNull() & x["category"].isNotNull())
    return F.slice(F.array_sort(known), 1, k)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image and model once, with its top categories; what is dealt out are these, not all scores."""
    rows = read_table(spark, data_dir, "flower_scores").where(F.col("log_scores").isNotNull())
    true = F.array_position("classes", F.col("category")).cast("int")
    return rows.select("image_id", "model", "category", F.when(true > 0, F.get("log_scores", true - 1)).alias("true_score"),
                       top_items(F.col("log_scores"), F.col("classes"), F.col("names"), TOP).alias("top")).dropDuplicates(
        ["image_id", "model"])


def flower_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most probable categories of each photograph under each model."""
    items = _scored(spark, data_dir).select("image_id", "model", F.posexplode("top").alias("i", "t"))
    return items.select("image_id", "model", (F.col("i") + 1).alias("position"), "t.category", "t.name",
                        F.exp(-F.col("t.minus")).alias("probability"))


def flower_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss, top-one and top-five accuracy of each model over the photographs with a known category."""
    known = _scored(spark, data_dir).where(F.col("true_score").isNotNull())
    place = F.array_position(F.transform("top", lambda t: t["category"]), F.col("category"))
    return known.groupBy("model").agg(
        F.count(F.lit(1)).alias("images"), F.avg(-F.col("true_score")).alias("log_loss"),
        F.avg((place == 1).cast("double")).alias("top1_accuracy"), F.avg((place > 0).cast("double")).alias("top5_accuracy"))


_ITEMS_CTE = """
once AS (SELECT DISTINCT ON (image_id, model) * FROM flower_scores WHERE log_scores IS NOT NULL),
items AS (SELECT image_id, model, unnest(range(1, len(log_scores) + 1)) AS place, log_scores, classes, names FROM once),
placed AS (SELECT image_id, model, classes[place] AS category, names[place] AS name, exp(log_scores[place]) AS probability,
                  CAST(row_number() OVER (PARTITION BY image_id, model ORDER BY log_scores[place] DESC, place) AS INTEGER)
                    AS position
           FROM items WHERE log_scores[place] IS NOT NULL AND classes[place] IS NOT NULL)"""

FLOWER_TOP_CATEGORIES_SQL = f"""WITH {_ITEMS_CTE}
SELECT image_id, model, position, category, name, probability FROM placed WHERE position <= 5
"""

FLOWER_MODEL_AUDIT_SQL = f"""WITH {_ITEMS_CTE},
known AS (SELECT *, log_scores[list_position(classes, category)] AS score FROM once
          WHERE list_position(classes, category) > 0)
SELECT k.model, count(*) AS images, avg(-k.score) AS log_loss, avg(CAST(p.position = 1 AS INTEGER)) AS top1_accuracy,
       avg(CAST(p.position <= 5 AS INTEGER)) AS top5_accuracy
FROM known k JOIN placed p ON k.image_id = p.image_id AND k.model = p.model AND k.category = p.category
WHERE k.score IS NOT NULL GROUP BY k.model
"""
