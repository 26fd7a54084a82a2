"""Sentiment and topic models over comments, built from Spark ML stages.

Training and scoring are Spark ML pipelines (n-grams, count vectors,
naive Bayes, random forests, LDA); splits come from seeded key hashes, so a
rerun holds out the same rows.  Only model-sized results (vocabularies,
metrics, topic terms) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalar import tokens, without_words
from ..operators.models import fold_of, multiclass_report, stratified_split
from ..session import read_table, scratch_path, ship_package
from .comments import STOP_WORDS, commented_cases, vocabulary
from .contact_centre import distinct_cases

LABELS = ("negative", "neutral", "positive")
NB_ALPHAS = (0.05, 0.1, 0.5, 1.0)


def labelled_docs(docs: DataFrame, key: str, text: str, label: str = "sentiment") -> DataFrame:
    """Distinct documents with a label and at least one token (stop words removed)."""
    out = docs.filter(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        key, label, without_words(tokens(text), STOP_WORDS).alias("toks"))
    return out.filter(F.size("toks") > 0)


def _ngram_stages(vocab_size: int = 200):
    from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer

    return [NGram(n=2, inputCol="toks", outputCol="__bi"),
            SQLTransformer(statement="SELECT *, concat(toks, __bi) AS __grams FROM __THIS__"),
            CountVectorizer(inputCol="__grams", outputCol="features", vocabSize=vocab_size)]


def train_naive_bayes(train: DataFrame, key: str, label: str = "sentiment", folds: int = 5,
                      alphas: Sequence[float] = NB_ALPHAS, seed: int = 42):
    """Fit counts of the 200 most frequent 1- and 2-grams + multinomial naive Bayes, alpha by k-fold CV."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    indexer = StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc")
    nb = NaiveBayes(modelType="multinomial", featuresCol="features", labelCol="label")
    pipe = Pipeline(stages=[*_ngram_stages(), indexer, nb])
    grid = ParamGridBuilder().addGrid(nb.smoothing, list(alphas)).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=folds, seed=seed, parallelism=4,
                        evaluator=MulticlassClassificationEvaluator(metricName="accuracy", labelCol="label"),
                        foldCol="__fold")
    model = cv.fit(train.withColumn("__fold", fold_of(key, folds, seed)))
    return model.bestModel, [float(m) for m in model.avgMetrics]


def score_labels(model, df: DataFrame) -> DataFrame:
    """Predicted label (name) and the probability of that label."""
    from pyspark.ml.functions import vector_to_array

    labels = model.stages[-2].labels
    scored = model.transform(df)
    lab_arr = F.array(*[F.lit(x) for x in labels])
    return scored.withColumn("predicted", F.element_at(lab_arr, F.col("prediction").cast("int") + 1)).withColumn(
        "probability_of_predicted", F.array_max(vector_to_array("probability")))


def sentiment_naive_bayes(spark: SparkSession, base: str, test_fraction: float = 0.3, seed: int = 42,
                          model_path: str | None = None) -> DataFrame:
    """Three-class naive Bayes on labelled case comments, scored on a held-out 30%."""
    docs = labelled_docs(commented_cases(spark, base), "case_id", "comment")
    split = stratified_split(docs, "case_id", "sentiment", test_fraction, seed).cache()
    model, _ = train_naive_bayes(split.filter(~F.col("is_test")), "case_id")
    if model_path:
        model.write().overwrite().save(model_path)
    out = score_labels(model, split.filter(F.col("is_test")))
    return out.select("case_id", "sentiment", "predicted", F.col("probability_of_predicted").alias("probability"))


def run_sentiment_naive_bayes(spark: SparkSession, base: str, model_path: str, seed: int = 42) -> dict:
    """Train, save the model with its vocabulary, reload it, score held-out comments and report metrics."""
    from pyspark.ml import PipelineModel

    docs = labelled_docs(commented_cases(spark, base), "case_id", "comment")
    split = stratified_split(docs, "case_id", "sentiment", 0.3, seed).cache()
    model, cv_scores = train_naive_bayes(split.filter(~F.col("is_test")), "case_id")
    model.write().overwrite().save(model_path)
    loaded = PipelineModel.load(model_path)
    scored = score_labels(loaded, split.filter(F.col("is_test")))
    report = multiclass_report(scored, "sentiment", "predicted")
    report["cv_accuracy"] = cv_scores
    report["vocabulary"] = len(loaded.stages[2].vocabulary)
    return report


def staff_sentiment(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Three-class naive Bayes on labelled employee survey responses, scored on a held-out 30%."""
    surveys = read_table(spark, base, "staff_surveys").dropDuplicates(["survey_id"])
    docs = labelled_docs(surveys, "survey_id", "response")
    split = stratified_split(docs, "survey_id", "sentiment", 0.3, seed).cache()
    model, _ = train_naive_bayes(split.filter(~F.col("is_test")), "survey_id")
    return score_labels(model, split.filter(F.col("is_test"))).select("survey_id", "sentiment", "predicted")


def run_staff_sentiment(spark: SparkSession, base: str, results: str, run_ts) -> int:
    """Score held-out survey answers and append them to the run-stamped results table."""
    from ..sources.sinks import append_run
    preds = staff_sentiment(spark, base)
    append_run(preds, results, run_ts)
    return preds.count()


def tfidf_features(train: DataFrame, test: DataFrame, size: int = 200):
    """TF-IDF vectors fitted on training documents only: vocabulary, tf = n / vocabulary tokens, idf = log2(N / df)."""
    from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import Vectors

    counts = train.select(F.explode("toks").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    vocab = [r.term for r in counts.orderBy(F.col("n").desc(), F.col("term")).limit(size).collect()]
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="toks", outputCol="__counts")
    tr = cv.transform(train)
    from pyspark.ml.functions import vector_to_array
    tr = tr.filter(F.aggregate(vector_to_array("__counts"), F.lit(0.0), lambda a, x: a + x) > 0)
    te = cv.transform(test)
    te = te.filter(F.aggregate(vector_to_array("__counts"), F.lit(0.0), lambda a, x: a + x) > 0)
    docs_n = tr.count()
    present = tr.select(F.posexplode(vector_to_array("__counts")).alias("i", "c")).filter(F.col("c") > 0)
    df_by = {r.i: r.n for r in present.groupBy("i").agg(F.count(F.lit(1)).alias("n")).collect()}
    idf = [math.log2(docs_n / df_by[i]) if df_by.get(i) else 0.0 for i in range(len(vocab))]
    norm = Normalizer(inputCol="__counts", outputCol="__tf", p=1.0)
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="__tf", outputCol="features")
    return scale.transform(norm.transform(tr)), scale.transform(norm.transform(te)), vocab


def sentiment_forest(spark: SparkSession, base: str, seed: int = 42, folds: int = 5) -> DataFrame:
    """50-tree random forest on TF-IDF of labelled comments; stratified 20% held out; depth by 5-fold CV."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    docs = labelled_docs(commented_cases(spark, base), "case_id", "comment")
    split = stratified_split(docs, "case_id", "sentiment", 0.2, seed).cache()
    train, test, _ = tfidf_features(split.filter(~F.col("is_test")), split.filter(F.col("is_test")))
    indexer = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    train, test = indexer.transform(train), indexer.transform(test)
    rf = RandomForestClassifier(numTrees=50, seed=seed, featuresCol="features", labelCol="label")
    grid = ParamGridBuilder().addGrid(rf.maxDepth, [5, 10]).build()
    cv = CrossValidator(estimator=rf, estimatorParamMaps=grid, numFolds=folds, seed=seed, parallelism=2,
                        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"), foldCol="__fold")
    model = cv.fit(train.withColumn("__fold", fold_of("case_id", folds, seed))).bestModel
    scored = model.transform(test)
    lab = F.array(*[F.lit(x) for x in indexer.labels])
    return scored.select("case_id", "sentiment", F.element_at(lab, F.col("prediction").cast("int") + 1).alias("predicted"))


# A small valence lexicon of our own (word: valence on a -4..4 scale), English and Spanish.
LEXICON = {
    "good": 1.9, "great": 3.1, "excellent": 3.2, "excelente": 3.2, "amazing": 2.8, "happy": 2.7, "thanks": 1.9,
    "thank": 1.5, "gracias": 1.9, "friendly": 2.2, "amable": 2.2, "kind": 2.4, "easy": 1.9, "fast": 1.3,
    "rápido": 1.3, "resolved": 1.6, "resuelto": 1.6, "helpful": 1.9, "love": 3.2, "perfect": 2.7, "bien": 1.6,
    "bueno": 1.9, "genial": 2.8, "satisfied": 1.8, "contento": 2.0,
    "bad": -2.5, "terrible": -3.1, "awful": -3.1, "horrible": -2.5, "pésimo": -3.0, "malo": -2.5, "slow": -1.4,
    "lento": -1.4, "rude": -2.0, "unresolved": -1.6, "angry": -2.3, "late": -1.0, "broken": -1.9, "worst": -3.1,
    "waiting": -0.8, "espera": -0.8, "problem": -1.7, "problema": -1.7, "never": -0.6, "nunca": -0.6,
    "disappointed": -2.1, "useless": -1.8, "mal": -2.0, "cancel": -0.9,
}
# Words that flip the valence of the next word, and words that strengthen it.
NEGATIONS = ("not", "no", "never", "nunca", "without", "sin")
BOOSTERS = {"very": 0.293, "really": 0.293, "extremely": 0.293, "muy": 0.293, "so": 0.293, "super": 0.293}


def _word_values(values: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def lexicon_scores(docs: DataFrame, key: str, text: str, lexicon: dict | None = None) -> DataFrame:
    """Compound valence s / sqrt(s^2 + 15) per document, with negation and boosters from the previous token.

    Everything happens within the row, so nothing is shuffled.  Contracted
    negations ("isn't", "don't") are read as "not".  Empty, NULL or unmatched
    documents score 0.
    """
    lex, boosters = _word_values(lexicon or LEXICON), _word_values(BOOSTERS)
    toks = tokens(F.regexp_replace(F.lower(F.col(text)), "n['\u2019]t\\b", " not"))
    before = F.concat(F.array(F.lit("")), toks)

    def valence(pair: Column) -> Column:
        v, prev = F.coalesce(lex[pair["word"]], F.lit(0.0)), pair["prev"]
        v = v + F.signum(v) * F.coalesce(boosters[prev], F.lit(0.0))
        return F.when(prev.isin(*NEGATIONS), v * -0.74).otherwise(v)

    pairs = F.zip_with(toks, F.slice(before, 1, F.size(toks)), lambda w, p: F.struct(w.alias("word"), p.alias("prev")))
    total = F.coalesce(F.aggregate(pairs, F.lit(0.0), lambda s, p: s + valence(p)), F.lit(0.0))
    out = docs.select(key, total.alias("__s")).select(
        key, (F.col("__s") / F.sqrt(F.col("__s") * F.col("__s") + 15.0)).alias("compound"))
    return out.select(key, "compound", F.when(F.col("compound") >= 0.2, F.lit("positive")).when(
        F.col("compound") <= -0.2, F.lit("negative")).otherwise(F.lit("neutral")).alias("label"))


def sentiment_lexicon(spark: SparkSession, base: str) -> DataFrame:
    """Compound lexicon valence and label of every commented case."""
    return lexicon_scores(commented_cases(spark, base), "case_id", "comment")


def _lexicon_model(texts: pd.Series) -> pd.DataFrame:
    """Binary polarity model used when the caller supplies none: lexicon sign and strength."""
    import re
    out_label, out_conf = [], []
    for t in texts.fillna(""):
        s = sum(LEXICON.get(w, 0.0) for w in re.findall(r"[^\W\d_]+", t.lower()))
        comp = s / math.sqrt(s * s + 15.0)
        out_label.append("POSITIVE" if comp >= 0 else "NEGATIVE")
        out_conf.append(0.5 + abs(comp) / 2)
    return pd.DataFrame({"label": out_label, "confidence": out_conf})


def apply_batches(df: DataFrame, text_col: str, model: Callable[[pd.Series], pd.DataFrame]) -> DataFrame:
    """Run a caller's batch model (pandas Series of texts -> DataFrame(label, confidence)) over Arrow batches."""
    fn = model

    @F.pandas_udf("struct<label:string,confidence:double>")
    def run(texts: pd.Series) -> pd.DataFrame:
        return fn(texts)

    return df.withColumn("__m", run(F.col(text_col)))


def polarity_scores(df: DataFrame, key: str, text: str, model=None, cutoff: float = 0.7) -> DataFrame:
    """Signed polarity (+1 positive, -1 negative) from a binary model; 0 at confidence <= cutoff or empty text."""
    scored = apply_batches(df.select(key, text), text, model or _lexicon_model)
    empty = F.col(text).isNull() | (F.trim(F.col(text)) == "")
    sign = F.when(F.upper(F.col("__m.label")).startswith("POS"), F.lit(1)).otherwise(F.lit(-1))
    pol = F.when(empty | (F.col("__m.confidence") <= cutoff), F.lit(0)).otherwise(sign)
    return scored.select(key, F.col("__m.label").alias("model_label"), F.col("__m.confidence").alias("confidence"),
                         pol.cast("int").alias("polarity"),
                         F.when(pol == 1, "positive").when(pol == -1, "negative").otherwise("neutral").alias("sentiment"))


def comment_polarity_scoring(spark: SparkSession, base: str, model=None) -> DataFrame:
    """Caller-supplied binary sentiment model over comments, turned into signed polarity."""
    ship_package(spark)
    cases = distinct_cases(read_table(spark, base, "cases"))
    return polarity_scores(cases, "case_id", "comment", model)


# Suffixes stripped by the light stemmer, longest first (Spanish and English inflections).
SUFFIXES = ("amente", "mente", "aciones", "ación", "ations", "ation", "ings", "ing", "edly", "ed", "es", "s")


def light_stem(word: str) -> str:
    """Strip one inflectional suffix when at least three letters remain."""
    for suf in SUFFIXES:
        if word.endswith(suf) and len(word) - len(suf) >= 3:
            return word[: -len(suf)]
    return word


def normalize_terms(docs: DataFrame, key: str, text: str, stemmer: Callable[[str], str] = light_stem) -> DataFrame:
    """Map every token through a stemmer by stemming the distinct vocabulary once, then joining back."""
    toks = docs.select(key, F.explode(without_words(tokens(text), STOP_WORDS)).alias("term"))
    vocab = toks.select("term").distinct()
    fn = stemmer

    @F.pandas_udf("string")
    def stem(terms: pd.Series) -> pd.Series:
        return terms.map(fn)

    mapping = vocab.withColumn("normalized", stem("term"))
    return toks.join(mapping, "term").groupBy("term", "normalized").agg(F.count(F.lit(1)).alias("occurrences"))


def term_normalisation(spark: SparkSession, base: str) -> DataFrame:
    """Comment vocabulary with its stems and occurrence counts."""
    ship_package(spark)
    return normalize_terms(commented_cases(spark, base), "case_id", "comment")


def comment_topics(spark: SparkSession, base: str, ks: Sequence[int] = (2, 3, 4, 5, 6), seed: int = 42,
                   top_terms: int = 5) -> DataFrame:
    """LDA topics of comments, k chosen by coherence (mean topic cosine similarity low, divergence high).

    One row per comment with its main topic, and of that topic: the rank by
    documents, the documents whose main topic it is, its top terms, the
    chosen k and sentiment counts.  Every term counts, also one seen once.
    """
    from pyspark.ml.clustering import LDA
    from pyspark.ml.feature import CountVectorizer
    from pyspark.ml.functions import vector_to_array

    docs = commented_cases(spark, base).select("case_id", "sentiment",
                                               without_words(tokens("comment"), STOP_WORDS).alias("toks"))
    docs = docs.filter(F.size("toks") > 0)
    cvm = CountVectorizer(inputCol="toks", outputCol="features", vocabSize=2**31 - 1).fit(docs)
    data = cvm.transform(docs).cache()
    best = None
    for k in ks:
        model = LDA(k=k, seed=seed, maxIter=20, optimizer="online").fit(data)
        tm = model.topicsMatrix().toArray().T
        rows = [r / r.sum() for r in tm]
        cos = [sum(a * b for a, b in zip(x, y)) / math.sqrt(sum(a * a for a in x) * sum(b * b for b in y))
               for i, x in enumerate(rows) for y in rows[i + 1:]]
        kl = [sum(a * math.log(a / b) for a, b in zip(x, y) if a > 0 and b > 0)
              for i, x in enumerate(rows) for j, y in enumerate(rows) if i != j]
        score = (sum(kl) / len(kl) if kl else 0.0) - (sum(cos) / len(cos) if cos else 0.0)
        if best is None or score > best[0]:
            best = (score, k, model)
    _, k, model = best
    vocab = cvm.vocabulary
    topics = model.describeTopics(top_terms).collect()
    terms = {t.topic: [vocab[i] for i in t.termIndices] for t in topics}
    spark_terms = spark.createDataFrame([(t, terms[t]) for t in terms], "topic int, top_terms array<string>")
    main = model.transform(data).withColumn("__d", vector_to_array("topicDistribution")).withColumn(
        "topic", F.array_position(F.col("__d"), F.array_max("__d")).cast("int") - 1).select("case_id", "sentiment", "topic")
    per = main.groupBy("topic").agg(F.count(F.lit(1)).alias("documents"),
                                    *[F.count_if(F.col("sentiment") == s).alias(s) for s in LABELS])
    out = spark_terms.join(per, "topic", "left").fillna(0, ["documents", *LABELS])
    w = Window.orderBy(F.col("documents").desc(), F.col("topic"))
    ranked = out.withColumn("rank", F.row_number().over(w)).withColumn("k", F.lit(k))
    return main.select("case_id", "topic").join(F.broadcast(ranked), "topic").select(
        "case_id", "topic", "rank", "documents", "top_terms", "k", *LABELS)
