"""Quality rules: layout counts, and how much more a text looks like a trusted set than the corpus.

Words and word pairs are hashed into a fixed number of buckets.  Their shares in the trusted texts
and in the whole corpus give each bucket a log-likelihood ratio; a text scores the mean ratio of
its words and pairs.  Everything runs as built-in functions on each row's own word array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_source

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
RUN = 5


def words_of(text: str | Column) -> Column:
    """A text's words; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def with_hashes(docs: DataFrame, text: str) -> DataFrame:
    """`docs` with `__words`, `__hashes` of the words and `__pairs`, hashes of each word with the next."""
    docs = docs.withColumn("__words", words_of(F.col(text)))
    docs = docs.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
    after = F.slice("__hashes", 2, F.greatest(F.size("__hashes") - 1, F.lit(0)))
    before = F.slice("__hashes", 1, F.greatest(F.size("__hashes") - 1, F.lit(0)))
    return docs.withColumn("__pairs", F.zip_with(before, after, lambda x, y: F.xxhash64(x, y)))


def layout_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`.

    `n_dup_lines` counts lines that hold a word and equal an earlier line; `n_repeat_words` counts
    words inside runs of five words that occur twice or more in the text, the first time included.
    Columns with these names are replaced; a null text counts as empty.
    """
    return _layout_counts(with_hashes(docs, text), text).drop("__words", "__hashes", "__pairs")


def _layout_counts(docs: DataFrame, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    runs = F.transform(
        F.slice("__pairs", 1, F.greatest(F.size("__words") - (RUN - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get("__pairs", i + 2), F.get("__hashes", i + 4)),
    )
    docs = docs.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)).cast("long"),
            "__lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            "__runs": runs,
        }
    )
    # Only texts with a repeated run are sorted; equal runs then stand side by side.
    some = F.size(F.array_distinct("__runs")) < F.size("__runs")
    placed = F.sort_array(F.transform("__runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    docs = docs.withColumns(
        {
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "__placed": F.when(some, placed),
        }
    )

    def run(i: Column) -> Column:
        return F.get("__placed", i)["run"]

    twice = F.filter("__placed", lambda x, i: x["run"].eqNullSafe(run(i + 1)) | (i > 0) & x["run"].eqNullSafe(run(i - 1)))
    docs = docs.withColumn("__at", F.sort_array(F.transform(twice, lambda x: x["at"])))
    covered = F.transform("__at", lambda x, i: F.least(F.lit(RUN), F.coalesce(F.get("__at", i + 1) - x, F.lit(RUN))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("__lines", "__runs", "__placed", "__at")


def bucket_counts(docs: DataFrame, text: str, buckets: int, name: str) -> DataFrame:
    """How often each bucket occurs in all words and word pairs of `docs`."""
    hashes = with_hashes(docs.select(text), text).select(F.explode(F.concat("__hashes", "__pairs")).alias("hash"))
    return hashes.groupBy(F.pmod("hash", F.lit(buckets)).cast("int").alias("bucket")).agg(F.count("*").alias(name))


def score_against_target(
    docs: DataFrame, target: DataFrame, text: str = "text", buckets: int = 16384, least: float = -0.1
) -> DataFrame:
    """`docs` with layout counts, `base_failed`, `target_ratio` and `kept`.

    `target` holds the trusted texts; counts cover all of it and all of `docs`, and each bucket
    starts at one.  `target_ratio` is the mean over the text's words and word pairs of
    ln(share in target / share in docs), 0 for a text without words.  A text is kept if it passes
    the base rules (10 words or more, at most 20% of them in repeated runs) and its ratio is at
    least `least`.  An empty target gives every text a ratio near that of the corpus itself.
    """
    raw = bucket_counts(docs, text, buckets, "raw")
    trusted = bucket_counts(target, text, buckets, "trusted")
    table = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    table = table.join(raw, "bucket", "left").join(trusted, "bucket", "left").fillna(0)
    table = table.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "trusted"))).alias("all"),
        F.sum("raw").alias("raw"),
        F.sum("trusted").alias("trusted"),
    )
    shift = F.log((F.col("raw") + buckets) / (F.col("trusted") + buckets))
    ratios = F.transform("all", lambda x: F.log((x["trusted"] + 1) / (x["raw"] + 1)) + shift)
    # A constant of fixed length; lambda functions can't refer to a subquery.
    ratios = table.select(F.concat_ws(",", ratios.cast("array<string>"))).first()[0]
    ratios = F.split(F.lit(ratios), ",").cast("array<double>")

    docs = _layout_counts(with_hashes(docs, text), text)
    total = F.aggregate(
        F.concat("__hashes", "__pairs"), F.lit(0.0), lambda a, x: a + F.get(ratios, F.pmod(x, F.lit(buckets)).cast("int"))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        docs.withColumn("target_ratio", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)).otherwise(0.0))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("target_ratio") >= least))
        .drop("__words", "__hashes", "__pairs")
    )


#: Labelled documents that stand for the trusted ones.
TRUSTED = 50_000


def trusted_documents(spark: SparkSession, sf_dir: str, most: int = TRUSTED) -> DataFrame:
    """Texts of documents that reviewers labelled as good and not toxic.

    If there are more than `most`, those whose ids have the lowest hashes are taken.  Their ids are
    few enough to be broadcast, so no text is moved to find them.
    """
    good = read_source(spark, sf_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return read_source(spark, sf_dir, "documents").join(F.broadcast(good), "doc_id", "left_semi").select("text")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Layout counts, likeness to the trusted documents, and the verdict on every document."""
    docs = read_source(spark, sf_dir, "documents").select("doc_id", "text")
    return score_against_target(docs, trusted_documents(spark, sf_dir)).drop("text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """`docs` without those that fail the base rules or look unlike the trusted documents."""
    scored = score_against_target(docs, trusted_documents(spark, sf_dir))
    # A filter on a row number stays where it is; moved down, it would work out the counts once for each use.
    scored = scored.withColumn("__row", F.monotonically_increasing_id())
    return scored.where("kept and __row >= 0").select(*docs.columns)
