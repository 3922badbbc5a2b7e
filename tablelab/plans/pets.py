"""Image-classifier audit: true labels from file names, label matches and per-model scores.

Inputs are classifier outputs (one row per image file and model) and a small
vocabulary of dog labels.  Everything is relational; the vocabulary, a fixed
lookup list, is attached as a scalar array subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.text import strip_ws
from tablelab.session import scratch_path
from tablelab.sources.tables import read_table, write_table

# Models in their declared order; others follow by name.
DECLARED_MODELS = ["resnet", "alexnet", "vgg"]


def true_labels(predictions: DataFrame) -> DataFrame:
    """Label from each distinct, non-hidden file name: letters-only parts, lower case, space-joined."""
    names = predictions.select("filename").distinct().where(~F.col("filename").startswith("."))
    stem = F.regexp_replace(F.lower("filename"), r"\.[^.]*$", "")
    parts = F.filter(F.split(stem, "_"), lambda p: p.rlike(r"^\p{L}+$"))
    label = strip_ws(F.array_join(parts, " "))
    return names.select("filename", F.when(label != "", label).alias("label"))


def pet_true_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """True label per image file."""
    return true_labels(read_table(spark, data_dir, "pet_predictions"))


def dog_vocabulary(dog_names: DataFrame) -> DataFrame:
    """Every comma-separated alias of every vocabulary line, trimmed and lower-cased."""
    items = dog_names.select(F.explode(F.split("line", ",")).alias("item"))
    return items.select(F.lower(strip_ws("item")).alias("name")).where(F.col("name") != "").distinct()


def label_match(predictions: DataFrame, dog_names: DataFrame) -> DataFrame:
    """Per (file, model): normalised prediction, label match and the two dog flags."""
    vocab = dog_vocabulary(dog_names).agg(F.collect_set("name").alias("v")).scalar()
    rows = predictions.join(true_labels(predictions), "filename")
    norm = F.lower(strip_ws("prediction"))
    rows = rows.select("filename", "model", "label", norm.alias("prediction_norm"))
    items = F.transform(F.split("prediction_norm", ","), lambda x: strip_ws(x))
    return rows.select(
        "filename", "model", "label", "prediction_norm",
        F.coalesce(F.col("prediction_norm").contains(F.col("label")), F.lit(False)).alias("match"),
        F.coalesce(F.array_contains(vocab, F.col("label")), F.lit(False)).alias("truth_is_dog"),
        F.coalesce(F.arrays_overlap(items, vocab), F.lit(False)).alias("predicted_is_dog"),
    )


def _match(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_match(read_table(spark, data_dir, "pet_predictions"), read_table(spark, data_dir, "dog_names"))


def pet_label_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label match and dog flags for every image and model."""
    return _match(spark, data_dir)


def _pct(num: str, den: str):
    return F.coalesce(F.try_divide(100.0 * F.col(num), F.col(den)), F.lit(0.0))


def audit_summary(matches: DataFrame) -> DataFrame:
    """The seven counts and four percentages per model, in one aggregate."""
    m, td, pd_ = F.col("match"), F.col("truth_is_dog"), F.col("predicted_is_dog")
    agg = matches.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_images"), F.count_if(td).alias("n_dogs_img"),
        F.count_if(m).alias("n_match"), F.count_if(td & pd_).alias("n_correct_dogs"),
        F.count_if(~td & ~pd_).alias("n_correct_notdogs"), F.count_if(m & td).alias("n_correct_breed"))
    agg = agg.withColumn("n_notdogs_img", F.col("n_images") - F.col("n_dogs_img"))
    return agg.select(
        "model", "n_images", "n_dogs_img", "n_notdogs_img", "n_match", "n_correct_dogs", "n_correct_notdogs",
        "n_correct_breed", _pct("n_match", "n_images").alias("pct_match"),
        _pct("n_correct_dogs", "n_dogs_img").alias("pct_correct_dogs"),
        _pct("n_correct_breed", "n_dogs_img").alias("pct_correct_breed"),
        _pct("n_correct_notdogs", "n_notdogs_img").alias("pct_correct_notdogs"))


def pet_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit counts and percentages per classifier model, stored beside the results per image."""
    root = scratch_path(spark, "pet-audit")
    write_audit(spark, data_dir, root)
    return spark.read.parquet(f"{root}/pet_audit_summary")


def write_audit(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the per-image results and, beside them, the per-model summary."""
    matches = _match(spark, data_dir)
    write_table(matches, f"{out_dir}/pet_label_match", partition_by=["model"])
    stored = spark.read.parquet(f"{out_dir}/pet_label_match")
    write_table(audit_summary(stored), f"{out_dir}/pet_audit_summary")


def pet_audit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misclassified images: missed dogs, false dogs and wrong breeds."""
    m = _match(spark, data_dir)
    td, pd_ = F.col("truth_is_dog"), F.col("predicted_is_dog")
    kind = (F.when(td & ~pd_, "missed_dog").when(pd_ & ~td, "false_dog")
            .when(td & pd_ & ~F.col("match"), "wrong_breed"))
    return m.select("filename", "model", kind.alias("kind"), "label", "prediction_norm").where(
        F.col("kind").isNotNull())


def pet_dog_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model as a dog detector: confusion counts, accuracy, precision, recall, F1."""
    m = _match(spark, data_dir)
    t, p = F.col("truth_is_dog"), F.col("predicted_is_dog")
    agg = m.groupBy("model").agg(F.count_if(t & p).alias("tp"), F.count_if(~t & p).alias("fp"),
                                 F.count_if(t & ~p).alias("fn"), F.count_if(~t & ~p).alias("tn"))
    z = F.lit(0.0)
    prec = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), z)
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), z)
    out = agg.select("model", "tp", "fp", "fn", "tn",
                     F.coalesce(F.try_divide(F.col("tp") + F.col("tn"),
                                             F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")), z).alias(
                         "accuracy"),
                     prec.alias("precision"), rec.alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), z)
    return out.withColumn("f1", f1)


def classification_report(rows: DataFrame, by: str, label: str, predicted: str) -> DataFrame:
    """Per group and class: precision, recall, F1, support; plus accuracy, macro and weighted averages.

    Classes are the union of true and predicted classes.  Counts come from two
    aggregates (by true class and by predicted class) joined on the class, so
    the per-class table is as large as the class list, never as the rows.
    """
    true_c = rows.groupBy(F.col(by).alias("__g1"), F.col(label).alias("__c1")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col(label) == F.col(predicted)).alias("tp"))
    pred_c = rows.groupBy(F.col(by).alias("__g2"), F.col(predicted).alias("__c2")).agg(
        F.count(F.lit(1)).alias("predicted"))
    per = true_c.join(pred_c, (F.col("__g1") == F.col("__g2")) & F.col("__c1").eqNullSafe(F.col("__c2")), "full")
    per = per.select(F.coalesce("__g1", "__g2").alias(by), F.coalesce("__c1", "__c2").alias("class"),
                     F.coalesce("support", F.lit(0)).alias("support"), F.coalesce("tp", F.lit(0)).alias("tp"),
                     F.coalesce("predicted", F.lit(0)).alias("predicted"))
    z = F.lit(0.0)
    per = per.withColumn("precision", F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), z)) \
             .withColumn("recall", F.coalesce(F.try_divide(F.col("tp"), F.col("support")), z))
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), z))
    totals = per.groupBy(by).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.coalesce(F.try_divide(F.col("correct"), F.col("n")), z)
    summary = totals.select(by, F.inline(F.array(
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1")),
        F.struct(F.lit("macro avg").alias("class"), F.coalesce("mp", z).alias("precision"),
                 F.coalesce("mr", z).alias("recall"), F.coalesce("mf", z).alias("f1")),
        F.struct(F.lit("weighted avg").alias("class"),
                 F.coalesce(F.try_divide(F.col("wp"), F.col("n")), z).alias("precision"),
                 F.coalesce(F.try_divide(F.col("wr"), F.col("n")), z).alias("recall"),
                 F.coalesce(F.try_divide(F.col("wf"), F.col("n")), z).alias("f1")),
    )), F.col("n").alias("support"))
    cols = [by, "class", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(summary.select(*cols))


def pet_breed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and true label: precision, recall, F1 and support, with the summary rows."""
    m = _match(spark, data_dir)
    first_item = strip_ws(F.split("prediction_norm", ",")[0])
    rows = m.withColumn("predicted_class", F.when(F.col("match"), F.col("label")).otherwise(first_item))
    return classification_report(rows, "model", "label", "predicted_class")


def pet_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked within each audit percentage; ties go to the first-declared model."""
    s = pet_audit_summary(spark, data_dir)
    metrics = ["pct_match", "pct_correct_dogs", "pct_correct_breed", "pct_correct_notdogs"]
    long = s.select("model", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])))
    order = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in DECLARED_MODELS]), F.col("model")),
                       F.lit(len(DECLARED_MODELS) + 1))
    w = Window.partitionBy("metric").orderBy(F.col("value").desc(), order, F.col("model"))
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("metric", "model", "value", "rank", (F.col("rank") == 1).alias("best"))


_MATCH_SQL = """
WITH names AS (SELECT DISTINCT filename FROM pet_predictions WHERE NOT starts_with(filename, '.')),
lab AS (
  SELECT filename,
    nullif(regexp_replace(array_to_string(list_filter(string_split(regexp_replace(lower(filename), '\\.[^.]*$', ''),
      '_'), lambda x: regexp_matches(x, '^[[:alpha:]]+$')), ' '), '^\\s+|\\s+$', '', 'g'), '') AS label
  FROM names),
vocab AS (SELECT DISTINCT lower(regexp_replace(unnest(string_split(line, ',')), '^\\s+|\\s+$', '', 'g')) AS name
          FROM dog_names),
v AS (SELECT list(name) AS v FROM vocab WHERE name <> ''),
m AS (SELECT p.filename, p.model, l.label,
             lower(regexp_replace(p.prediction, '^\\s+|\\s+$', '', 'g')) AS prediction_norm
      FROM pet_predictions p JOIN lab l ON p.filename = l.filename),
lm AS (
  SELECT filename, model, label, prediction_norm, coalesce(contains(prediction_norm, label), false) AS match,
         coalesce(list_contains(v, label), false) AS truth_is_dog,
         coalesce(len(list_intersect(list_transform(string_split(prediction_norm, ','),
                  lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), v)) > 0, false) AS predicted_is_dog
  FROM m, v)"""

PET_LABEL_MATCH_SQL = f"{_MATCH_SQL}\nSELECT * FROM lm"

PET_TRUE_LABELS_SQL = f"{_MATCH_SQL}\nSELECT * FROM lab"

PET_AUDIT_SUMMARY_SQL = f"""{_MATCH_SQL},
a AS (SELECT model, count(*) AS n_images, count(*) FILTER (WHERE truth_is_dog) AS n_dogs_img,
             count(*) FILTER (WHERE match) AS n_match,
             count(*) FILTER (WHERE truth_is_dog AND predicted_is_dog) AS n_correct_dogs,
             count(*) FILTER (WHERE NOT truth_is_dog AND NOT predicted_is_dog) AS n_correct_notdogs,
             count(*) FILTER (WHERE match AND truth_is_dog) AS n_correct_breed
      FROM lm GROUP BY model)
SELECT model, n_images, n_dogs_img, n_images - n_dogs_img AS n_notdogs_img, n_match, n_correct_dogs,
       n_correct_notdogs, n_correct_breed,
       coalesce(100.0 * n_match / nullif(n_images, 0), 0.0) AS pct_match,
       coalesce(100.0 * n_correct_dogs / nullif(n_dogs_img, 0), 0.0) AS pct_correct_dogs,
       coalesce(100.0 * n_correct_breed / nullif(n_dogs_img, 0), 0.0) AS pct_correct_breed,
       coalesce(100.0 * n_correct_notdogs / nullif(n_images - n_dogs_img, 0), 0.0) AS pct_correct_notdogs
FROM a
"""

PET_AUDIT_ERRORS_SQL = f"""{_MATCH_SQL}
SELECT * FROM (
  SELECT filename, model,
         CASE WHEN truth_is_dog AND NOT predicted_is_dog THEN 'missed_dog'
              WHEN predicted_is_dog AND NOT truth_is_dog THEN 'false_dog'
              WHEN truth_is_dog AND predicted_is_dog AND NOT match THEN 'wrong_breed' END AS kind,
         label, prediction_norm
  FROM lm) WHERE kind IS NOT NULL
"""

PET_DOG_METRICS_SQL = f"""{_MATCH_SQL},
c AS (SELECT model, count(*) FILTER (WHERE truth_is_dog AND predicted_is_dog) AS tp,
             count(*) FILTER (WHERE NOT truth_is_dog AND predicted_is_dog) AS fp,
             count(*) FILTER (WHERE truth_is_dog AND NOT predicted_is_dog) AS fn,
             count(*) FILTER (WHERE NOT truth_is_dog AND NOT predicted_is_dog) AS tn FROM lm GROUP BY model),
pr AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
             coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c)
SELECT model, tp, fp, fn, tn, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1
FROM pr
"""
