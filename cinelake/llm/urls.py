"""Allow or block web addresses by host and path rules, and by a learned classifier.

The classifier is a logistic regression on hashed character n-grams of the
host and the path. It is trained on a small table of labelled addresses and
decides wherever no rule does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5)
HASH_BUCKETS = 1 << 18
REGULARIZATION = 0.001
# An address is blocked when its score is above this. By ``held_out_scores``, it is the lowest tenth at which
# fewer than one in ten ordinary sites is blocked when all its words are new to the model.
BLOCK_ABOVE = 0.8

# Words in host names of sites that are not wanted in training data (gambling, adult, medicine and loan sellers,
# fakes, pirated files, advertising and tracking, link spam, fraud), and of ordinary sites.
UNWANTED_WORDS = (
    "casino poker roulette blackjack jackpot slots slotmachine betting bets sportsbook bookmaker wager gambling lottery lotto "
    "bingo baccarat freespins highroller "
    "porn porno xxx sex sexcam adult nude naked erotic escort camgirls hookup milf fetish hentai livecams stripper webcamsex "
    "viagra cialis pills pharmacy-discount steroids dietpills weightloss painkillers tramadol xanax levitra supplements-cheap "
    "payday payday-loan quickloans fastcash easycredit debt-relief binaryoptions forex-signals crypto-profit getrich earnmoney "
    "replica fakewatches rolex-copy outlet-bags knockoff counterfeit fake-id "
    "warez cracked keygen serialkeys torrent nulled freedownloads pirated moviez mp3free "
    "ads adserver adserve banners popunder popads tracker tracking clicktrack pixel-count affiliate doubleads retarget adclick "
    "spam seo-links linkfarm backlinks linkexchange traffic-bot buyfollowers clickbait bulkmail autosurf "
    "phishing malware free-prize winner-gift giveaway-iphone account-verify hacktool botnet spyware scam"
).split()
WANTED_WORDS = (
    "news herald gazette tribune times journal magazine weather broadcast radio "
    "library university school college academy kindergarten science physics chemistry biology mathematics astronomy geology "
    "history museum archive gallery theatre opera orchestra cinema literature poetry novels grammar dictionary encyclopedia "
    "cooking recipes bakery kitchen restaurant vegetables garden flowers woodwork knitting sewing pottery painting photography "
    "travel hiking camping mountains railway airport cycling sailing harbour hotel "
    "football tennis swimming athletics chess rowing hockey basketball "
    "hospital clinic dentist medicine nursing health-advice nutrition veterinary "
    "council parliament ministry police firebrigade courthouse embassy charity church community "
    "software linux python database compiler electronics robotics engineering opensource documentation "
    "birds wildlife forest ocean climate farming horses dogs fishing insects "
    "furniture bicycles bookshop toys insurance bank accounting architecture plumbing carpenter"
).split()
# Every word stands in every frame, so that only the words tell the two kinds apart.
FRAMES = ("https://{}.com/", "http://www.{}-online.net/", "https://best-{}.org/", "http://shop.my{}.info/", "https://{}24.co.uk/", "http://www.the-{}-site.com/")

# Columns that ``filter_urls`` adds.
ADDED = ("host", "path", "rule", "block_score", "verdict")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The default training table: ``url``, ``label`` (1: unwanted) and the ``word`` it was made from."""
    words = F.lit([[word, str(label)] for label, group in enumerate((WANTED_WORDS, UNWANTED_WORDS)) for word in group])
    rows = spark.range(1).select(F.explode(words).alias("word")).select("word", F.explode(F.lit(list(FRAMES))).alias("frame"))
    return rows.select(
        F.replace("frame", F.lit("{}"), F.col("word")[0]).alias("url"),
        F.col("word")[1].cast("double").alias("label"),
        F.col("word")[0].alias("word"),
    )


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for a null url or one without ``://``."""
    lower = F.translate(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def _ngrams(text: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text)))
    return F.flatten(F.array(*(F.transform(starts, lambda i, n=n: F.substring(text, i, F.lit(n))) for n in NGRAM_SIZES)))


def with_ngrams(pages: DataFrame) -> DataFrame:
    """Add ``ngrams`` of the host (marked with ``h``) and the path (``p``)."""
    host, path = (F.concat(F.lit(mark), F.col(name), F.lit("$")) for mark, name in (("^", "host"), ("", "path")))
    return pages.withColumn(
        "ngrams",
        F.concat(F.transform(_ngrams(host), lambda x: F.concat(F.lit("h"), x)), F.transform(_ngrams(path), lambda x: F.concat(F.lit("p"), x))),
    )


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on ``url`` and ``label`` rows (1: block)."""
    stages = [
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True),
        LogisticRegression(regParam=REGULARIZATION, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(with_ngrams(with_host_and_path(labelled)).select("ngrams", "label"))


def held_out_scores(labelled: DataFrame, key: str = "word", folds: int = 5) -> DataFrame:
    """Score every labelled address by a model that saw no address with its ``key``: ``word``, ``label``, ``block_score``.

    By ``word``, the sites' words are new to the model; by ``url``, only their combinations are.
    """
    dealt = labelled.withColumn("_fold", F.pmod(F.xxhash64(key), F.lit(folds)))
    parts = []
    for fold in range(folds):
        model = train_url_model(dealt.where(F.col("_fold") != fold))
        scored = model.transform(with_ngrams(with_host_and_path(dealt.where(F.col("_fold") == fold))))
        parts.append(scored.select("word", "label", vector_to_array("probability")[1].alias("block_score")))
    return reduce(DataFrame.unionByName, parts)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` (allow or block) to ``pages``.

    A rule is a verdict and a host followed by a path prefix, such as
    ``("block", "example.org/es/")``. It fits the host and its subdomains. The
    longest fitting rule wins (ties: the one given first); without one the
    classifier decides. A null url has an empty host and path. Columns of
    ``pages`` that are named like an added one are replaced.
    """
    # The model adds columns of its own, so the page's are set aside.
    own = [c for c in pages.columns if c not in ADDED]
    aside = pages.select("url", F.struct(*(pages[f"`{c}`"] for c in own)).alias("_page"))
    scored = model.transform(with_ngrams(with_host_and_path(aside)))
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append((on_host & F.col("path").startswith(slash + path), verdict, rule))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for fit, says, name in reversed(fits):
        rule, verdict = F.when(fit, F.lit(name)).otherwise(rule), F.when(fit, F.lit(says)).otherwise(verdict)
    score = vector_to_array("probability")[1]
    learned = F.when(score > BLOCK_ABOVE, "block").otherwise("allow")
    return scored.select(
        *(F.col("_page")[c].alias(c) for c in own), "host", "path", rule.alias("rule"), score.alias("block_score"), F.coalesce(verdict, learned).alias("verdict")
    )
