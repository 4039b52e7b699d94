"""Models of news texts: sentiment learned from descriptions that name it, and topics."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions import keyword_sentiment, parse_instant
from feedmart.functions.text import title_words

#: Words that hold a label word, in any case, are no evidence.
LABEL_WORD = "(?i)positive|negative"
#: One article in so many is held out.
HELD_OUT = 5
TOPICS = 8
STARTS = 5
VOCABULARY = 20_000
TOP_WORDS = 5


def evidence(text: Column | str) -> Column:
    """Different words of a text, without those that hold a label word."""
    return F.filter(F.coalesce(title_words(text), F.array().cast("array<string>")), lambda word: ~F.rlike(word, F.lit(LABEL_WORD)))


def headline_sentiment_model(raw_articles: DataFrame) -> DataFrame:
    """Every different description without a keyword, with `positive`, the probability that its words are good news.

    A logistic regression learns from descriptions that the keyword rule labels. Those of every fifth
    title are held out first, with all their versions: `held_out_auc` is how often a positive one among them scores above a negative
    one (0.5: no better than chance). NULL descriptions are left out. Without descriptions of both labels
    nothing can be learned, and `positive` is NULL."""
    texts = raw_articles.where("description is not null").groupBy("description").agg(F.min("title").alias("title"))
    texts = texts.select("title", "description", keyword_sentiment("description").alias("rule"), evidence("description").alias("words"))
    counted = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16, binary=True).transform(texts)
    labelled = counted.where("rule <> 0").withColumn("label", (F.col("rule") > 0).cast("double")).persist()
    held_out = F.pmod(F.xxhash64("title"), F.lit(HELD_OUT)) == 0
    unknown = counted.where("rule = 0")
    learner = LogisticRegression(regParam=0.05, maxIter=50)
    auc = None
    parts = [labelled.where(~held_out), labelled.where(held_out)]
    if all(part.select("label").distinct().count() == 2 for part in parts):
        auc = BinaryClassificationEvaluator().evaluate(learner.fit(parts[0]).transform(parts[1]))
    if labelled.select("label").distinct().count() == 2:
        positive = vector_to_array("probability")[1]
        scored = learner.fit(labelled).transform(unknown).select("description", positive.alias("positive"))
    else:
        scored = unknown.select("description", F.lit(None).cast("double").alias("positive"))
    return scored.withColumn("held_out_auc", F.lit(auc).cast("double"))


def headline_topics(articles: DataFrame, topics: int = TOPICS) -> tuple[DataFrame, DataFrame]:
    """`articles` with their `topic`, and each topic's most typical words.

    `articles` has title and description; those without words that other articles use too have no topic."""
    text = F.concat_ws(" ", "title", "description")
    words = articles.withColumn("words_", evidence(text))
    # A word that half of all articles use tells no topic, nor does one that stands in a single article.
    counter = CountVectorizer(inputCol="words_", outputCol="features", vocabSize=VOCABULARY, minDF=2.0, maxDF=0.5)
    shared = words.select(F.explode("words_").alias("word")).groupBy("word").count().where("count > 1")
    if shared.isEmpty():
        names = words.sparkSession.createDataFrame([], "topic int, words string")
        return articles.withColumn("topic", F.lit(None).cast("int")), names
    counts = counter.fit(words)
    counted = counts.transform(words)
    weighed = IDF(inputCol="features", outputCol="weights").fit(counted).transform(counted)
    filled = F.exists(vector_to_array("weights"), lambda weight: weight > 0)
    held = weighed.where(filled)
    learner = KMeans(k=topics, maxIter=40, distanceMeasure="cosine", featuresCol="weights", predictionCol="topic")
    held = held.persist()
    # A start can leave two topics in one group; the closest grouping of several starts is kept.
    model = min((learner.setSeed(seed).fit(held) for seed in range(STARTS)), key=lambda tried: tried.summary.trainingCost)
    found = model.transform(held).select(*articles.columns, "topic")
    without = weighed.where(~filled)
    whole = found.unionByName(without.select(*articles.columns, F.lit(None).cast("int").alias("topic")))
    centres = [(i, " ".join(counts.vocabulary[w] for w in (-centre).argsort()[:TOP_WORDS])) for i, centre in enumerate(model.clusterCenters())]
    return whole, words.sparkSession.createDataFrame(centres, "topic int, words string")


def headline_topic_clusters(raw_articles: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Articles per category, month of publication and topic, with the topic's most typical words.

    Each different article of a category counts once. Sizes add up to the articles: those without a topic or
    without a valid date have NULL there."""
    month = F.date_format(parse_instant("published_at"), "yyyy-MM").alias("month")
    articles = raw_articles.select("category", "title", "source_name", "description", month).groupBy("category", "title", "source_name")
    articles = articles.agg(F.max("description").alias("description"), F.min("month").alias("month"))
    found, names = headline_topics(articles, topics)
    sizes = found.groupBy("category", "month", "topic").agg(F.count(F.lit(1)).alias("articles"))
    return sizes.join(F.broadcast(names), "topic", "left").select("category", "month", "topic", "words", "articles")
