"""Text jobs over case comments: term frequencies, TF-IDF, issue tagging and breakdowns.

Tokens are the lower-cased maximal runs of Unicode letters of a comment, so
accented words stay whole ('envío' is one token) and digits or punctuation
only separate.  All work runs as array expressions and grouped counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import tokens, without_words
from ..operators.joins import fits_broadcast
from ..session import read_table
from .contact_centre import distinct_cases

# Default stop words (English and Spanish function words common in comments).
STOP_WORDS = ("a", "an", "and", "the", "to", "of", "my", "was", "is", "in",
              "el", "la", "los", "las", "de", "que", "y", "en", "un", "una")

# Default issue taxonomy, in priority order (earlier wins ties).
ISSUE_TAXONOMY = {
    "billing": ["billing", "invoice", "factura", "tarifa", "charged", "payment", "refund"],
    "delivery": ["delivery", "shipping", "envío", "pedido", "order", "late"],
    "access": ["login", "password", "cuenta", "account", "app"],
    "service": ["agent", "rude", "waiting", "espera", "transferred", "slow"],
}


def commented_cases(spark: SparkSession, base: str) -> DataFrame:
    cases = distinct_cases(read_table(spark, base, "cases"))
    return cases.filter(F.col("comment").isNotNull())


def term_counts(docs: DataFrame, text_col: str, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Occurrences of each term over all documents (partial counts per task, then one shuffle)."""
    toks = docs.select(F.explode(without_words(tokens(text_col), stop_words)).alias("term"))
    return toks.groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def comment_terms(spark: SparkSession, base: str, min_count: int = 5, top: int = 50,
                  stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """The most frequent comment terms (count >= 5) ranked by count, ties by term."""
    counts = term_counts(commented_cases(spark, base), "comment", stop_words).filter(F.col("count") >= min_count)
    order = [F.col("count").desc(), F.col("term").asc()]
    top_rows = counts.orderBy(*order).limit(top)
    return top_rows.select("term", "count", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def _stop_sql(stop_words=STOP_WORDS) -> str:
    return "[" + ", ".join(f"'{w}'" for w in stop_words) + "]"


TOKENS_SQL = f"""
docs AS (SELECT DISTINCT * FROM cases WHERE comment IS NOT NULL),
tok AS (SELECT case_id, sentiment, unnest(regexp_extract_all(lower(comment), '\\p{{L}}+')) AS term FROM docs),
kept AS (SELECT * FROM tok WHERE NOT list_contains({_stop_sql()}, term))"""

COMMENT_TERMS_SQL = "WITH " + TOKENS_SQL + """,
c AS (SELECT term, count(*) AS count FROM kept GROUP BY 1 HAVING count(*) >= 5)
SELECT term, count, CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank
FROM c QUALIFY row_number() OVER (ORDER BY count DESC, term) <= 50
"""


def vocabulary(docs: DataFrame, text_col: str, size: int = 200, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """The ``size`` terms with most occurrences (ties by term), as a small (term) table."""
    counts = term_counts(docs, text_col, stop_words)
    return counts.orderBy(F.col("count").desc(), F.col("term").asc()).limit(size).select("term")


def tfidf_frame(docs: DataFrame, key: str, text_col: str, vocab: DataFrame,
                stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """(key, term, n, tf, tfidf) with tf = n / vocabulary tokens of the document, idf = log2(N / df)."""
    toks = docs.select(key, F.explode(without_words(tokens(text_col), stop_words)).alias("term"))
    v = F.broadcast(vocab) if fits_broadcast(vocab) else vocab
    inv = toks.join(v, "term", "left_semi")
    n = inv.groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))
    doc_len = n.groupBy(key).agg(F.sum("n").alias("__len"))
    df_ = n.groupBy("term").agg(F.count(F.lit(1)).alias("__df"))
    big_n = doc_len.agg(F.count(F.lit(1))).scalar()
    out = n.join(doc_len, key).join(F.broadcast(df_) if fits_broadcast(df_) else df_, "term").withColumn("__N", big_n)
    tf = F.col("n") / F.col("__len")
    return out.select(key, "term", "n", tf.alias("tf"), (tf * F.log2(F.col("__N") / F.col("__df"))).alias("tfidf"))


def comment_tfidf(spark: SparkSession, base: str, size: int = 200) -> DataFrame:
    """TF-IDF weights of case comments over the 200 most frequent terms."""
    docs = commented_cases(spark, base)
    return tfidf_frame(docs, "case_id", "comment", vocabulary(docs, "comment", size))


COMMENT_TFIDF_SQL = "WITH " + TOKENS_SQL + """,
voc AS (SELECT term FROM kept GROUP BY 1 ORDER BY count(*) DESC, term LIMIT 200),
n AS (SELECT case_id, term, count(*) AS n FROM kept WHERE term IN (SELECT term FROM voc) GROUP BY 1, 2),
l AS (SELECT case_id, sum(n) AS len FROM n GROUP BY 1),
d AS (SELECT term, count(*) AS df FROM n GROUP BY 1),
t AS (SELECT count(*) AS big_n FROM l)
SELECT n.case_id, n.term, n.n, n.n / l.len AS tf, n.n / l.len * log2(t.big_n / d.df) AS tfidf
FROM n JOIN l USING (case_id) JOIN d USING (term), t
"""


def tag_issues(docs: DataFrame, text_col: str, taxonomy: Mapping[str, Sequence[str]] = ISSUE_TAXONOMY) -> DataFrame:
    """Add ``issue`` (category sharing most distinct words, earlier wins ties, else 'other') and ``matches``."""
    toks = F.array_distinct(tokens(text_col))
    scores = [F.struct(F.size(F.array_intersect(toks, F.array(*[F.lit(w) for w in words]))).alias("m"),
                       F.lit(-i).alias("p"), F.lit(name).alias("issue"))
              for i, (name, words) in enumerate(taxonomy.items())]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    out = docs.withColumn("__best", best)
    return out.withColumn("matches", F.col("__best.m").cast("int")).withColumn(
        "issue", F.when(F.col("matches") > 0, F.col("__best.issue")).otherwise(F.lit("other"))).drop("__best")


def issue_tagging(spark: SparkSession, base: str) -> DataFrame:
    """Issue category of each commented case."""
    tagged = tag_issues(commented_cases(spark, base), "comment")
    return tagged.select("case_id", "issue", "matches")


def _issue_sql() -> str:
    parts = []
    for i, (name, words) in enumerate(ISSUE_TAXONOMY.items()):
        arr = "[" + ", ".join(f"'{w}'" for w in words) + "]"
        parts.append(f"SELECT case_id, sentiment, '{name}' AS issue, {i} AS prio, "
                     f"len(list_intersect(list_distinct(toks), {arr})) AS m FROM d")
    return ("docs AS (SELECT DISTINCT * FROM cases WHERE comment IS NOT NULL),\n"
            "d AS (SELECT case_id, sentiment, regexp_extract_all(lower(comment), '\\p{L}+') AS toks FROM docs),\n"
            "s AS (" + " UNION ALL ".join(parts) + "),\n"
            "tagged AS (SELECT case_id, sentiment, CASE WHEN m > 0 THEN issue ELSE 'other' END AS issue, "
            "CAST(m AS INTEGER) AS matches FROM s QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY m DESC, prio) = 1)")


ISSUES_SQL = _issue_sql()
ISSUE_TAGGING_SQL = "WITH " + ISSUES_SQL + "\nSELECT case_id, issue, matches FROM tagged\n"


def issue_breakdown(spark: SparkSession, base: str, sentiments: Sequence[str] = ("negative", "neutral")) -> DataFrame:
    """Issue counts and shares among comments labelled negative or neutral."""
    tagged = tag_issues(commented_cases(spark, base), "comment").filter(F.col("sentiment").isin(*sentiments))
    per = tagged.groupBy("sentiment", "issue").agg(F.count(F.lit(1)).alias("cases"))
    return per.withColumn("share_pct", F.col("cases") * 100.0 / F.sum("cases").over(Window.partitionBy("sentiment")))


ISSUE_BREAKDOWN_SQL = "WITH " + ISSUES_SQL + """
SELECT sentiment, issue, count(*) AS cases, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY sentiment) AS share_pct
FROM tagged WHERE sentiment IN ('negative', 'neutral') GROUP BY 1, 2
"""
