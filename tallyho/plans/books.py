"""Word frequencies and book statistics over lines of text.

Tokens are produced by built-in ``split``/``explode`` and counted with a
``groupBy``: each task pre-counts its words before the shuffle, so a
Zipf-hot word like "the" costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.text import ASCII_SEPARATORS, has_word_character, unicode_tokens
from tallyho.operators.ranking import top_k, top_k_per_group
from tallyho.sources.tables import read_table


def word_counts(lines: DataFrame, text_col: str = "text", unicode: bool = True, keep_empty: bool = True) -> DataFrame:
    """``word, n`` over every line of ``text_col``.

    In ASCII mode words are lower-cased after splitting, one exploded token
    at a time (lower-casing first would turn a few non-ASCII letters, such
    as the Kelvin sign, into ASCII letters).
    """
    if unicode:
        words = lines.select(F.explode(unicode_tokens(text_col)).alias("word"))
    else:
        raw = lines.select(F.explode(F.split(F.col(text_col), ASCII_SEPARATORS, -1)).alias("word"))
        words = raw.select(F.lower("word").alias("word"))
    if not keep_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_UNICODE_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}_]+')) AS word FROM book_lines)
GROUP BY word
"""


def word_count_unicode(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies with Unicode word boundaries; the empty token is kept."""
    return word_counts(read_table(spark, tables, "book_lines").select("text"), unicode=True)


WORD_COUNT_ASCII_SQL = r"""
SELECT lower(word) AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS word FROM book_lines)
GROUP BY lower(word)
"""


def word_count_ascii(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies where only ASCII letters, digits and underscore form words."""
    return word_counts(read_table(spark, tables, "book_lines").select("text"), unicode=False)


TOP_WORDS_SQL = r"""
WITH c AS (SELECT word, count(*) AS n
           FROM (SELECT unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}_]+')) AS word FROM book_lines)
           WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 20
"""


def top_words(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` commonest words (empty token excluded), ties by code point order."""
    counts = word_counts(read_table(spark, tables, "book_lines").select("text"), keep_empty=False)
    return top_k(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n").orderBy("rank")


RAREST_WORDS_SQL = r"""
WITH c AS (SELECT word, count(*) AS n
           FROM (SELECT unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}_]+')) AS word FROM book_lines)
           WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n, word) AS INT) AS rank, word, n
FROM c ORDER BY n, word LIMIT 20
"""


def rarest_words(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` least frequent words (empty token excluded), ties by code point order."""
    counts = word_counts(read_table(spark, tables, "book_lines").select("text"), keep_empty=False)
    return top_k(counts, [F.asc("n"), F.asc("word")], k).select("rank", "word", "n").orderBy("rank")


BOOK_STATS_SQL = r"""
WITH l AS (SELECT book_id, count(*) AS n_lines,
                  count(*) FILTER (WHERE NOT regexp_matches(text, '[\p{L}\p{Nd}]')) AS blank_lines
           FROM book_lines GROUP BY book_id),
w AS (SELECT book_id, count(*) AS n_words, count(DISTINCT word) AS distinct_words
      FROM (SELECT book_id, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}_]+')) AS word FROM book_lines)
      WHERE word <> '' GROUP BY book_id)
SELECT l.book_id, n_lines, blank_lines, coalesce(n_words, 0) AS n_words, coalesce(distinct_words, 0) AS distinct_words
FROM l LEFT JOIN w USING (book_id)
"""


def book_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, blank lines, words and vocabulary size per book.

    Words are counted per (book, word) first, so each book's vocabulary is
    formed by partial aggregation rather than by gathering its words.
    """
    lines = read_table(spark, tables, "book_lines").select("book_id", "text")
    per_line = lines.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~has_word_character("text"), 1)).alias("blank_lines"),
    )
    words = lines.select("book_id", F.explode(unicode_tokens("text")).alias("word")).where(F.col("word") != "")
    vocab = (
        words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("c"))
        .groupBy("book_id").agg(F.sum("c").alias("n_words"), F.count(F.lit(1)).alias("distinct_words"))
    )
    out = per_line.join(vocab, "book_id", "left")
    return out.select(
        "book_id", "n_lines", "blank_lines",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
    )


# --- chapter_keywords ------------------------------------------------------------------------

CHAPTER_KEYWORDS_SQL = r"""
WITH l AS (SELECT book_id, text, regexp_full_match(text, 'CHAPTER [0-9]+') AS heading,
                  count(*) FILTER (regexp_full_match(text, 'CHAPTER [0-9]+'))
                  OVER (PARTITION BY book_id ORDER BY line_no, line_id) AS chapter FROM book_lines),
c AS (SELECT book_id, chapter, word, count(*) AS n
      FROM (SELECT book_id, chapter, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{Nd}_]+')) AS word FROM l WHERE NOT heading)
      WHERE word <> '' GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
s AS (SELECT book_id, chapter, word, n,
             round(n * ln(((SELECT count(*) FROM (SELECT DISTINCT book_id, chapter FROM c)) + 1) / (df + 1)), 6) AS score
      FROM c JOIN d USING (word))
SELECT book_id, chapter, CAST(row_number() OVER w AS INT) AS rank, word, n, score FROM s
WINDOW w AS (PARTITION BY book_id, chapter ORDER BY score DESC, word) QUALIFY row_number() OVER w <= 10
"""


def with_chapter(lines: DataFrame, block_lines: int = 10_000) -> DataFrame:
    """Number the chapters of each book by its heading lines, and drop these.

    Headings are first counted per block of lines, so that no task sorts a
    whole book.
    """
    heading = F.col("text").rlike(r"\ACHAPTER [0-9]+\z")
    marked = lines.select(
        "book_id", "line_no", "line_id", "text", heading.alias("heading"), F.floor(F.col("line_no") / block_lines).alias("block")
    )
    blocks = marked.groupBy("book_id", "block").agg(F.count_if("heading").alias("inside"))
    earlier = Window.partitionBy("book_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("book_id", "block", F.coalesce(F.sum("inside").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("book_id", "block").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = marked.withColumn("own", F.count_if("heading").over(so_far)).join(blocks, ["book_id", "block"])
    return numbered.where(~F.col("heading")).select("book_id", (F.col("before") + F.col("own")).alias("chapter"), "text")


def chapter_keywords(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each chapter apart, by frequency and rarity over all chapters."""
    lines = with_chapter(read_table(spark, tables, "book_lines"))
    words = lines.select("book_id", "chapter", F.explode(unicode_tokens("text")).alias("word")).where(F.col("word") != "")
    counts = words.groupBy("book_id", "chapter", "word").agg(F.count(F.lit(1)).alias("n"))
    chapters = counts.agg(F.countDistinct("book_id", "chapter")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("n") * F.log(F.lit(chapters + 1.0) / (F.col("df") + 1)), 6)
    scored = counts.join(spread, "word").select("book_id", "chapter", "word", "n", score.alias("score"))
    best = top_k_per_group(scored, ["book_id", "chapter"], [F.desc("score"), F.asc("word")], k)
    return best.select("book_id", "chapter", "rank", "word", "n", "score")
