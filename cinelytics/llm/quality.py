"""Quality rules for documents, among them how many documents of a host share a line.

Menus, notices and licence lines come back on most pages of a host. Lines are
hashed in a normal form, the documents that hold each are counted per host, and
lines above the limits are cut. A document of which little is left is rejected.
Everything runs as Spark SQL expressions; texts are read once and never shuffled
to reach a verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.session import fresh_path

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated three-word windows
WINDOW = 3
MAX_DOCUMENTS = 10
MAX_SHARE = 0.01
LEAST_LEFT = 0.5


def line_key(line: Column) -> Column:
    """Hash of a line's normal form: lower case, every digit a 0, only letters and digits told apart."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(line), r"\p{Nd}", "0"), r"[^\p{L}\p{M}0]+", " "))


def _measured(docs: DataFrame) -> DataFrame:
    """Adds what the rules look at to each row; null text is empty.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines
    with a word that equal an earlier line); n_repeat_words (words in three-word
    windows found more than once, the first one included); base_failed; and
    `lines`, the key and number of words of every line with a word.
    """
    # Each step is a projection of its own: Spark then computes arrays once, not at every use.
    whole = F.coalesce("text", F.lit(""))
    split = docs.withColumn("words", F.filter(F.split(whole, SPACE + "+"), lambda w: w != "")).withColumn(
        "written", F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    )
    counted = split.select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        (F.char_length(whole) - F.regexp_count(whole, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("written") - F.size(F.array_distinct("written"))).cast("long").alias("n_dup_lines"),
        F.transform(
            "written", lambda line: F.struct(line_key(line).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words"))
        ).alias("lines"),
        F.expr(
            f"sort_array(transform(slice(words, 1, greatest(0, size(words) - {WINDOW - 1})), "
            f"(w, i) -> struct(xxhash64({', '.join(f'words[i + {k}]' for k in range(WINDOW))}) AS hash, i AS at)))"
        ).alias("windows"),
    )
    # Windows lie in hash order, so a repeated one has an equal neighbour.
    repeated = counted.withColumn("repeated", F.expr("""sort_array(transform(
        filter(windows, (w, i) -> w.hash = get(windows, i - 1).hash OR w.hash = get(windows, i + 1).hash), w -> w.at))"""))
    covered = F.expr(f"""aggregate(repeated, struct(-{WINDOW} AS last, 0L AS words),
        (done, at) -> struct(at AS last, done.words + least({WINDOW}, at - done.last) AS words), done -> done.words)""")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        repeated.withColumn("n_repeat_words", covered)
        .withColumn("base_failed", failed)
        .drop("windows", "repeated")
    )


def frequent_lines(
    rows: DataFrame, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE
) -> DataFrame:
    """(host, line): lines in more than `max_documents` documents of a host and more than `max_share` of them.

    Takes (host, content, lines). Documents with the same content count once, so
    copies of a text, which de-duplication handles, don't make its lines common.
    """
    held = rows.select("host", "content", F.explode(F.array_distinct("lines.line")).alias("line"))
    counts = held.groupBy("host", "line").agg(F.count_distinct("content").alias("n")).where(F.col("n") > max_documents)
    hosts = rows.groupBy("host").agg(F.count_distinct("content").alias("documents"))
    return counts.join(hosts, "host").where(F.col("n") > max_share * F.col("documents")).select("host", "line")


def _judged(
    docs: DataFrame, host: str, carried: Column, max_documents: int, max_share: float, least_left: float
) -> tuple[DataFrame, DataFrame]:
    """Rows with a number, their measures and verdict; and the (row, line) that are cut from them."""
    spark = docs.sparkSession
    asked = docs.select(
        carried.alias("doc"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")).alias("host"),
        F.monotonically_increasing_id().alias("row"),
    )
    path = fresh_path(spark, "line_quality")
    _measured(asked.withColumn("content", F.xxhash64("text"))).drop("text").write.parquet(path)
    rows = spark.read.parquet(path)
    lines = rows.select("row", "host", F.inline("lines"))
    cut = lines.join(frequent_lines(rows, max_documents, max_share), ["host", "line"], "left_semi")
    lost = cut.groupBy("row").agg(F.sum("words").alias("words_cut"))
    judged = rows.drop("lines", "host", "content").join(lost, "row", "left").withColumn(
        "words_cut", F.coalesce("words_cut", F.lit(0)).cast("long")
    )
    left = F.col("n_words") - F.col("words_cut")
    return judged.withColumn("kept", ~F.col("base_failed") & (left >= least_left * F.col("n_words"))), cut


def judge(
    docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
    max_share: float = MAX_SHARE, least_left: float = LEAST_LEFT,
) -> DataFrame:
    """The verdict on every document of (doc_id, text, `host`), one row for each input row.

    Returns doc_id, the measures, words_cut (in lines that too many documents of
    the host share) and kept: false if a basic rule fails or less than
    `least_left` of the words remains. Rows with a null host share one. An
    empty table gives no rows.
    """
    judged, _ = _judged(docs, host, F.col("doc_id"), max_documents, max_share, least_left)
    return judged.withColumnRenamed("doc", "doc_id").drop("row")


def clean(
    docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
    max_share: float = MAX_SHARE, least_left: float = LEAST_LEFT,
) -> DataFrame:
    """The documents that `judge` keeps, with all their columns and without their frequent lines."""
    judged, cut = _judged(docs, host, F.struct(*docs.columns), max_documents, max_share, least_left)
    gone = cut.groupBy("row").agg(F.collect_set("line").alias("gone"))
    kept = judged.where("kept").select("row", "doc").join(gone, "row", "left")
    lines = F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("gone", line_key(line)) | ~line.rlike(WORD))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(lines, "\n"))
    return kept.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
