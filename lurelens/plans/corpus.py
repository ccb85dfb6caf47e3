"""The corpus scoring plan, shared by every corpus job.

``Corpus`` reads the posts and configuration tables once and exposes each stage
as a lazily built DataFrame. Stages reused by several branches (featurized
posts, author profiles, scored posts) are written as Parquet tables in the shared folder,
which cuts their lineage and keeps them when an executor is lost.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions.lexicon import Vocabulary, load_vocabulary
from lurelens.operators import authors as A
from lurelens.operators import narratives as N
from lurelens.operators.content import featurize, score_content
from lurelens.operators.scoring import score_posts
from lurelens.sources.posts import clean_posts, conform_raw_posts
from lurelens.sources.tables import materialize, read_table


# What profiles, scores and the reports by place, time, account and reason are made from.
SCORING_COLUMNS = ("post_id", "author_hash", "date_ts", "platform_domain", "language", "primary_theme", "text_signature", "keyword_signature",
                   "narrative_signature", "signature_term_count", "is_weak", "content_risk", "content_reason_codes")

_VOCAB_CACHE: dict = {}


def cached_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """The lexicon and word lists of ``data_dir``, read once per session while the
    two configuration files are unchanged."""
    jvm = spark.sparkContext._jvm
    stamp = []
    for name in ("lure_lexicon", "term_lists"):
        p = jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        st = fs.getFileStatus(p)
        stamp.append((p.toString(), st.getLen(), st.getModificationTime()))
    key = (id(spark.sparkContext), tuple(stamp))
    if key not in _VOCAB_CACHE:
        _VOCAB_CACHE[key] = load_vocabulary(read_table(spark, data_dir, "lure_lexicon"),
                                            read_table(spark, data_dir, "term_lists"))
    return _VOCAB_CACHE[key]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def text_partitions(spark: SparkSession) -> int:
    """Partitions for the CPU-heavy text stage: at least four per core, so a few
    very long posts landing together do not leave the other cores idle."""
    return max(shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism)


class Corpus:
    """Lazily built stages of corpus scoring over ``<data_dir>/posts.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str, posts: DataFrame | None = None, texts: bool = True, signals: bool = True, extra: tuple[str, ...] = (), totals: bool | None = None):
        """For reports that only count and average: ``texts=False`` stores no post texts,
        and ``signals=False`` neither these nor any of the figures that content risk is made
        from, except the columns named in ``extra``. ``totals`` says whether author profiles
        tell the different raw URLs, themes and languages, which no score needs; by default
        only those of a corpus that stores everything do."""
        self.texts, self.signals, self.extra = texts, signals, extra
        self.totals = texts and signals if totals is None else totals
        self.spark = spark
        self.data_dir = data_dir
        self._posts = posts

    @functools.cached_property
    def raw_posts(self) -> DataFrame:
        df = self._posts if self._posts is not None else read_table(self.spark, self.data_dir, "posts")
        return conform_raw_posts(df)

    @functools.cached_property
    def vocab(self) -> Vocabulary:
        return cached_vocabulary(self.spark, self.data_dir)

    @functools.cached_property
    def prepared(self) -> DataFrame:
        """One cleaned row per post_id, hash-partitioned by post_id. The explicit
        partition count keeps the CPU-heavy text stage spread over all cores even
        when the table is small, and later joins on post_id reuse it."""
        n = text_partitions(self.spark)
        return clean_posts(self.raw_posts.repartition(n, "post_id").dropDuplicates(["post_id"]))

    @functools.cached_property
    def features(self) -> DataFrame:
        """Featurized posts with content risk and content reasons (not materialised)."""
        return score_content(featurize(self.prepared, self.vocab), self.vocab)

    @functools.cached_property
    def features_stored(self) -> DataFrame:
        """``features`` materialised once as Parquet for jobs that read it several times."""
        features = self.features.drop("folded_text")
        if not self.signals:
            # Clusters show an example, which most of these reports don't.
            example = N.example_text(F.col("original_text")) if "example_text" in self.extra else F.lit("")
            features = features.select(*SCORING_COLUMNS, *[c for c in self.extra if c != "example_text"], example.alias("example_text"))
        elif not self.texts:
            lured = {"lure_text": F.when(F.col("scam_signal_count") > 0, F.col("original_text"))} if "lure_text" in self.extra else {}
            features = features.withColumns({"example_text": N.example_text(F.col("original_text")), **lured}).drop("original_text", "normalized_text", "english_keywords")
        return materialize(features, "features")

    def store_features(self) -> DataFrame:
        """Materialise the features now, so every later stage reads the stored table."""
        return self.features_stored

    def _features_for(self) -> DataFrame:
        """The stored features when a job has already materialised them; otherwise
        the lazy features, of which Catalyst computes only the columns a stage uses
        (profiles need no lexicon or content risk)."""
        return self.__dict__.get("features_stored", self.features)

    @functools.cached_property
    def author_totals(self) -> DataFrame:
        return A.author_totals(self.raw_posts)

    @functools.cached_property
    def author_activity(self) -> DataFrame:
        return A.author_activity(self._features_for())

    @functools.cached_property
    def author_gaps(self) -> DataFrame:
        return A.author_gaps(self.__dict__.get("features_stored", self.prepared))

    @functools.cached_property
    def author_profiles(self) -> DataFrame:
        return materialize(A.author_profiles(self.author_activity, self.author_gaps, self.author_totals if self.totals else None), "author_profiles")

    @functools.cached_property
    def clusters(self) -> DataFrame:
        return N.narrative_clusters(self._features_for())

    @functools.cached_property
    def coordination(self) -> DataFrame:
        stored = self.__dict__.get("features_stored")
        posts = materialize(N.cluster_columns(self.features), "cluster-posts") if stored is None else stored
        return materialize(N.coordinated_clusters(posts), "coordination")

    @functools.cached_property
    def scored_view(self) -> DataFrame:
        """Scored posts, not materialised (for jobs that read them once)."""
        return score_posts(self.features_stored.drop("example_text"), self.author_profiles, self.coordination)

    @functools.cached_property
    def scored(self) -> DataFrame:
        """Scored posts materialised once as Parquet (for jobs and reports that read them several times)."""
        return materialize(self.scored_view, "scored")

    def suspicious(self) -> DataFrame:
        return self.scored.filter(F.col("risk_band").isin("Review", "High"))
