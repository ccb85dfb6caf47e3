"""Inference jobs: score feed messages, uploaded CSV files and scenario texts
against the context (profiles and text model) built from the posts corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.config import PREVIEW_TOP, ROLE_ORDER
from lurelens.functions.text import text_preview
from lurelens.functions.unicode_fold import unicode_trim
from lurelens.operators import textmodel as M
from lurelens.operators.content import featurize
from lurelens.operators.drift import feed_drift, value_counts
from lurelens.operators.inference import flat_predictions, score_new_posts
from lurelens.operators.joins import join_profile
from lurelens.plans.corpus import Corpus, cached_vocabulary, text_partitions
from lurelens.plans.training import check_holdout, ensure_context, train_text_model
from lurelens.sources import uploads as U
from lurelens.sources.exports import round_trip_csv
from lurelens.sources.stores import save_model
from lurelens.sources.stores import ScoringContext
from lurelens.sources.tables import WorkTables, materialize, new_work_dir, read_table


def _vocab(spark, data_dir):
    return cached_vocabulary(spark, data_dir)


def feed_rows(feed: DataFrame) -> DataFrame:
    """Distinct feed messages as inference rows (text plus metadata by alias)."""
    return feed.dropDuplicates(["message_id"]).select(
        "message_id", "received_at", "text", F.col("lang").alias("language"), F.col("link").alias("url"),
        F.col("user").alias("author_hash"), F.col("created_at").alias("date"),
        F.col("keywords").alias("english_keywords"))


# ---- feed -----------------------------------------------------------------

def context_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed message's author profile and narrative cluster, looked up
    in profiles built from the corpus (unrounded risks; null when not found)."""
    corpus = Corpus(spark, data_dir, signals=False)
    corpus.store_features()  # else each profile would work through all texts anew
    rows = feed_rows(read_table(spark, data_dir, "post_feed"))
    feats = featurize(rows.select("message_id", "author_hash", F.coalesce("text", F.lit("")).alias("text"),
                                  F.coalesce("english_keywords", F.lit("")).alias("kw")),
                      corpus.vocab, text_col="text", keywords_col="kw", sentiment_col=None)
    feats = feats.select("message_id", "author_hash", "narrative_signature")
    authors = corpus.author_profiles.select("author_hash", F.col("author_risk").alias("_ar"), F.lit(True).alias("_af"))
    clusters = corpus.coordination.select("narrative_signature", F.col("coordination_risk").alias("_cr"),
                                          F.lit(True).alias("_cf"))
    df = join_profile(feats, authors, "author_hash", spread_by="message_id")
    df = join_profile(df, clusters, "narrative_signature", spread_by="message_id")
    return df.select("message_id", "narrative_signature", F.col("_ar").alias("author_risk"),
                     F.col("_cr").alias("coordination_risk"), F.col("_af").isNotNull().alias("author_known"),
                     F.col("_cf").isNotNull().alias("narrative_known"))


def feed_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival and text measure, how far the day's messages are from the corpus.

    Shows when profiles, lexicon and text model no longer fit what arrives.
    """
    corpus = Corpus(spark, data_dir)
    feed = read_table(spark, data_dir, "post_feed").select("message_id", "text", F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("day"))
    messages = feed.repartition(text_partitions(spark), "message_id").dropDuplicates(["message_id"]).withColumn("keywords", F.lit(""))
    with WorkTables(spark, "drift") as work:
        by_day = work.store(value_counts(featurize(messages, corpus.vocab, text_col="text", keywords_col="keywords", sentiment_col=None), "day"))
        return materialize(feed_drift(by_day, value_counts(corpus.features)), "feed-drift")


def score_new_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct feed message with its metadata against the saved context."""
    ctx = ensure_context(spark, data_dir)
    rows = feed_rows(read_table(spark, data_dir, "post_feed"))
    scored = score_new_posts(rows, ctx, _vocab(spark, data_dir))
    return flat_predictions(scored, ["message_id", "received_at"])


def model_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed message: raw model score, whether rule evidence opens the gate, the
    gated score and the content risk after the model floors."""
    ctx = ensure_context(spark, data_dir)
    rows = feed_rows(read_table(spark, data_dir, "post_feed"))
    scored = score_new_posts(rows, ctx, _vocab(spark, data_dir))
    return scored.select("message_id", "nlp_model_used", "nlp_raw_text_risk", "nlp_support_allowed", "nlp_text_risk",
                         "content_risk", F.array_contains("top_reasons", "NLP_TEXT_MODEL_SUPPORT").alias("model_support"))


# ---- text model -------------------------------------------------------------

def pseudo_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = Corpus(spark, data_dir, signals=False, extra=M.LABEL_COLUMNS)
    return M.pseudo_labels(corpus.scored_view, corpus.vocab).select("post_id", "label", "risk_score", "stripped_char_len")


def balanced_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = Corpus(spark, data_dir, signals=False, extra=M.LABEL_COLUMNS)
    sample, plan = M.balanced_sample(materialize(M.pseudo_labels(corpus.scored_view, corpus.vocab).select("post_id", "label"), "labelled"))
    return sample.withColumn("per_class", F.lit(plan.per_class))


def hashed_ngrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = Corpus(spark, data_dir)
    df = M.add_feature_ids(corpus.features.select("post_id", "normalized_text"), "normalized_text", corpus.vocab)
    return df.select("post_id", "feature_ids", "feature_count")


def train_text_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the corpus's confident posts, save weights and metadata, return the weights."""
    corpus = Corpus(spark, data_dir, signals=False, extra=(*M.LABEL_COLUMNS, "normalized_text"))
    weights, meta = train_text_model(corpus)
    out = new_work_dir(spark, "text_model")
    save_model(spark, weights, meta, out)
    return spark.read.parquet(f"{out}/model_weights")


def score_text_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model score of every corpus post (null when the model or the post has no features)."""
    ctx = ensure_context(spark, data_dir)
    corpus = Corpus(spark, data_dir)
    posts = corpus.features.select("post_id", "normalized_text")
    if ctx.model is None or not ctx.model.trained:
        df = M.add_feature_ids(posts, "normalized_text", corpus.vocab)
        return df.select("post_id", "feature_count", F.lit(None).cast("double").alias("nlp_raw_text_risk"))
    df = posts.withColumn("_model", M.text_scores(F.col("normalized_text"), corpus.vocab, ctx.model.weights, ctx.model.scale, ctx.model.hash_dim))
    return df.select("post_id", "_model.feature_count", F.col("_model.score").alias("nlp_raw_text_risk"))


def model_holdout_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many unseen confident posts reach each model score that can raise a risk."""
    corpus = Corpus(spark, data_dir, signals=False, extra=(*M.LABEL_COLUMNS, "normalized_text"))
    with WorkTables(spark, "holdout") as work:
        labels = work.store(M.pseudo_labels(corpus.scored_view, corpus.vocab).select("post_id", "label", "narrative_signature"))
        labelled = work.store(labels.join(corpus.features_stored.select("post_id", "normalized_text"), "post_id"))
        return materialize(check_holdout(labelled, corpus.vocab), "holdout-check")


# ---- scenarios --------------------------------------------------------------

def scenario_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each scenario text and check its band, with the saved context of the corpus."""
    return scenario_results(spark, data_dir, ensure_context(spark, data_dir))


def scenario_results(spark: SparkSession, data_dir: str, ctx: ScoringContext) -> DataFrame:
    """Score each scenario text (text only) and check its band against the expectation."""
    sc = read_table(spark, data_dir, "scenarios")
    scored = score_new_posts(sc.select("scenario_id", "category", "expected_behavior", "text"), ctx,
                             _vocab(spark, data_dir))
    passed = F.when(F.col("expected_behavior") == "Low", F.col("risk_band") == "Low") \
        .otherwise(F.col("risk_band").isin("Review", "High"))
    return scored.select("scenario_id", "category", "expected_behavior", "risk_score", "risk_band", "label",
                         F.array_join("top_reasons", ";").alias("top_reasons"), passed.alias("passed"))


# ---- uploads ----------------------------------------------------------------

def parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(U.parse_uploads(read_table(spark, data_dir, "upload_files")), "upload_cells")


def parse_upload_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.data_cells(U.parse_uploads(read_table(spark, data_dir, "upload_files")))


def conform_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.conform_columns(U.parse_uploads(read_table(spark, data_dir, "upload_files"))).select(
        "file_id", "role", "column_name")


def _role_table(cells: DataFrame) -> DataFrame:
    roles = U.conform_columns(cells)
    return roles.groupBy("file_id").pivot("role", list(ROLE_ORDER)).agg(F.first("column_index"))


def upload_rows(cells: DataFrame, mode: str, text_column: str | None = None, defaults: dict[str, str] | None = None) -> DataFrame:
    """Inference rows from parsed cells.

    ``column``: files with a text column; one row per data record, text and
    metadata from the role columns. ``cells``: one row per non-empty cell outside
    the id and metadata columns, no per-row metadata. ``auto``: column mode where
    a text column exists, cell mode elsewhere.

    ``text_column`` names the text column instead of its aliases; files without it have
    none. ``defaults`` fill metadata that a row lacks: language, url, author_hash, date
    or english_keywords."""
    roles = _role_table(cells)
    if text_column is not None:
        named = cells.filter((F.col("source_row") == 0) & (F.col("column_name") == text_column)).groupBy("file_id").agg(F.min("column_index").alias("text"))
        roles = roles.drop("text").join(named, "file_id", "left")
    data = U.data_cells(cells).join(roles, "file_id")
    data = data.withColumn("_v", unicode_trim(F.col("value")))

    def pick(role):
        return F.max(F.when(F.col("column_index") == F.col(role), F.col("_v")))

    def blank_null(c):
        return F.when(c != "", c)

    rec = data.groupBy("file_id", "source_row").agg(
        F.first("text", ignorenulls=True).alias("_text_idx"),
        pick("text").alias("text"),
        F.max(F.when(F.col("column_index") == F.col("text"), F.col("column_name"))).alias("source_column"),
        pick("id").alias("_id"),
        *[pick(r).alias(f"_{r}") for r in ("language", "url", "author", "date", "keywords")],
    )
    column_rows = rec.filter(F.col("_text_idx").isNotNull()).select(
        "file_id", "source_row", "source_column", F.coalesce(F.col("text"), F.lit("")).alias("text"),
        blank_null(F.col("_id")).alias("test_id"),
        blank_null(F.col("_language")).alias("language"), blank_null(F.col("_url")).alias("url"),
        blank_null(F.col("_author")).alias("author_hash"), blank_null(F.col("_date")).alias("date"),
        blank_null(F.col("_keywords")).alias("english_keywords"))
    meta_idx = [F.col(r) for r in ("id", "language", "url", "author", "date", "keywords")]
    is_meta = F.lit(False)
    for c in meta_idx:
        is_meta = is_meta | (F.coalesce(c, F.lit(-1)) == F.col("column_index"))
    ids = data.select("file_id", "source_row", F.when(F.col("column_index") == F.col("id"), F.col("_v")).alias("_id")) \
        .groupBy("file_id", "source_row").agg(F.max("_id").alias("_id"))
    cell_src = data if mode == "cells" else data.filter(F.col("text").isNull())
    cell_rows = (cell_src.filter(~is_meta & (F.col("_v") != ""))
                 .join(ids, ["file_id", "source_row"], "left")
                 .select("file_id", "source_row", F.col("column_name").alias("source_column"),
                         F.col("_v").alias("text"), blank_null(F.col("_id")).alias("test_id"),
                         *[F.lit(None).cast("string").alias(c) for c in
                           ("language", "url", "author_hash", "date", "english_keywords")]))
    rows = column_rows if mode == "column" else cell_rows if mode == "cells" else column_rows.unionByName(cell_rows)
    return rows.withColumns({c: F.coalesce(c, F.lit(v)) for c, v in (defaults or {}).items()})


def _score_uploads(spark: SparkSession, data_dir: str, mode: str, **options) -> DataFrame:
    ctx = ensure_context(spark, data_dir)
    rows = upload_rows(parsed_uploads(spark, data_dir), mode, **options)
    # Rows are small but take long to score, so they are spread by number instead of by size.
    rows = rows.repartition(text_partitions(spark), "file_id", "source_row", "source_column")
    scored = score_new_posts(rows, ctx, _vocab(spark, data_dir))
    return flat_predictions(scored, ["file_id", "test_id", "source_row", "source_column"])


def score_table_rows_job(spark: SparkSession, data_dir: str, text_column: str | None = None, defaults: dict[str, str] | None = None) -> DataFrame:
    """Score the text column of every uploaded table; the options are those of ``upload_rows``."""
    return _score_uploads(spark, data_dir, "column", text_column=text_column, defaults=defaults)


def score_all_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_uploads(spark, data_dir, "cells")


def submission(predictions: DataFrame) -> DataFrame:
    """test_id (source_row when blank), text and label = score clipped to [0, 1], 4 places."""
    lab = F.round(F.least(F.greatest(F.col("risk_score"), F.lit(0.0)), F.lit(1.0)), 4)
    return predictions.select("file_id", F.coalesce(F.col("test_id"), F.col("source_row").cast("string")).alias("test_id"),
                              F.col("original_text").alias("text"), lab.alias("label"), "source_row", "source_column")


def batch_summary(predictions: DataFrame, top: int = 8) -> DataFrame:
    """Per file: counts and shares by band, label and evidence level; mean, median,
    P90 and max score; mean content and model risk; top reasons and triggers."""
    n = F.count(F.lit(1))
    aggs = [n.alias("rows")]
    for b in ("Low", "Review", "High"):
        aggs.append(F.count_if(F.col("risk_band") == b).alias(f"{b.lower()}_count"))
    for lab in ("Manipulative", "Organic"):
        aggs.append(F.count_if(F.col("label") == lab).alias(f"{lab.lower()}_count"))
    for ev in ("coordination_supported", "metadata_supported", "text_only"):
        aggs.append(F.count_if(F.col("evidence_level") == ev).alias(f"{ev}_count"))
    aggs += [F.avg("risk_score").alias("mean_score"), F.median("risk_score").alias("median_score"),
             F.percentile("risk_score", 0.9).alias("p90_score"), F.max("risk_score").alias("max_score"),
             F.avg("content_risk").alias("mean_content_risk"), F.avg("nlp_text_risk").alias("mean_nlp_text_risk")]
    base = predictions.groupBy("file_id").agg(*aggs)
    for c in ("low", "review", "high", "manipulative", "organic", "coordination_supported", "metadata_supported",
              "text_only"):
        base = base.withColumn(f"{c}_share", F.col(f"{c}_count") / F.greatest(F.col("rows"), F.lit(1)))

    def top_codes(col, name):
        ex = predictions.select("file_id", F.explode(F.split(F.col(col), ";")).alias("code")).filter(F.col("code") != "")
        cnt = ex.groupBy("file_id", "code").agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy("file_id").orderBy(F.col("n").desc(), F.col("code"))
        ranked = cnt.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top)
        return ranked.groupBy("file_id").agg(
            F.sort_array(F.collect_list(F.struct("_r", "code", "n"))).alias("_l")).select(
            "file_id", F.transform("_l", lambda s: F.struct(s["code"].alias("code"), s["n"].alias("posts"))).alias(name))

    out = base.join(top_codes("top_reasons", "top_reasons"), "file_id", "left")
    return out.join(top_codes("psychological_triggers", "top_triggers"), "file_id", "left")


def batch_histogram(predictions: DataFrame, bins: int = 30) -> DataFrame:
    """Per file: counts of scores in ``bins`` equal bins on [0, 1] (last bin closed),
    empty bins included (a fixed number of bins per file)."""
    b = F.least(F.floor(F.col("risk_score") * bins), F.lit(bins - 1)).cast("int")
    counts = predictions.groupBy("file_id", b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = predictions.select("file_id").distinct().select(
        "file_id", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["file_id", "bin"], "left")
            .select("file_id", "bin", (F.col("bin") / bins).alias("bin_start"), ((F.col("bin") + 1) / bins).alias("bin_end"),
                    F.coalesce("rows", F.lit(0)).alias("rows")))


def top_rows(predictions: DataFrame, top: int = 20) -> DataFrame:
    w = Window.partitionBy("file_id").orderBy(F.col("risk_score").desc(), F.col("source_row"), F.col("source_column"))
    return (predictions.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .withColumn("text_preview", text_preview(F.col("original_text"), PREVIEW_TOP)))


def score_csv_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every uploaded file (column mode when it has a text column, every cell
    otherwise) and write the submission, detail, summary, top-row and score-histogram tables.

    Each table holds all files keyed by ``file_id`` (clustered by it within the
    output files), rather than one folder per uploaded file, so the number of
    output files does not grow with the number of uploads."""
    predictions = materialize(_score_uploads(spark, data_dir, "auto"), "upload_predictions")
    out = new_work_dir(spark, "upload_scores")
    submission(predictions).drop("source_column").sortWithinPartitions("file_id", "source_row") \
        .write.options(header=True, quote='"', escape='"').mode("overwrite").csv(f"{out}/submission")
    predictions.sortWithinPartitions("file_id", "source_row").write.mode("overwrite").parquet(f"{out}/detail")
    batch_summary(predictions).write.mode("overwrite").parquet(f"{out}/summary")
    top_rows(predictions).write.mode("overwrite").parquet(f"{out}/top_rows")
    batch_histogram(predictions).write.mode("overwrite").parquet(f"{out}/score_histogram")
    return spark.read.parquet(f"{out}/detail")


def export_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the submission of all uploaded files as CSV and read it back."""
    rows = submission(_score_uploads(spark, data_dir, "auto")).drop("source_column")
    return round_trip_csv(rows, new_work_dir(spark, "submission"))


def batch_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_summary(materialize(_score_uploads(spark, data_dir, "auto"), "upload_predictions"))
