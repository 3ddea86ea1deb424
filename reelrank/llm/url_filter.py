"""URL filter: host and path rules first, then a classifier on character n-grams.

The classifier is a logistic regression on hashed n-grams of host and path.  It
learns from a small table of labelled URLs and judges those that no rule covers.
Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_SIZES = (3, 4, 5)
N_FEATURES = 1 << 14
MIN_SCORE = 0.5

#: Rules as host, then path; each holds for the host and all its subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Words by which sites that a crawl should leave out call themselves ...
BLOCKED_WORDS = (
    "casino", "slots", "poker", "roulette", "jackpot", "betting", "bets", "bookmaker", "pills", "viagra", "cialis", "steroids", "adult", "porn",
    "xxx", "escorts", "cams", "nudes", "spam", "backlinks", "ads", "adserver", "popunder", "tracker", "clickfraud", "payday", "getrich", "warez",
    "keygen", "cracked", "replica", "giveaway",
)
#: ... and those of sites to keep, some spelt much like the former.
ALLOWED_WORDS = (
    "news", "science", "library", "university", "museum", "weather", "gardening", "recipes", "history", "letters", "theatre", "thinking",
    "stations", "mountains", "herbarium", "reading", "tables", "students", "national", "bridges", "ontology", "threads", "herald", "orchestra",
    "handbook", "roads", "beads", "adults-learning", "cameras", "pillows", "spelling", "betterment", "tracks", "slotted", "research", "cinema",
    "school", "music", "travel", "photos", "hotel", "kitchen", "fashion", "health", "clinic", "energy", "engineering", "software", "documents",
    "garage", "bicycles", "railway", "airport", "football", "chess", "painting", "poetry", "language", "translate", "alphabet", "dictionary",
    "market", "bakery", "coffee", "furniture", "flowers", "animals", "birds", "fishing", "sailing", "climbing", "parents", "children", "village",
    "parliament", "council", "justice", "economy", "insurance", "support", "forum", "comments", "journal", "magazine", "radio", "podcast",
    "archive", "astronomy", "chemistry", "biology", "geology", "tickets", "calendar", "maps", "jobs", "careers", "charity", "church",
)
#: Words that both kinds of sites add to their names, before or after.
ADDED_WORDS = ("best", "online", "top", "my", "the", "new", "club", "zone", "world", "hub", "daily", "live", "shop", "group", "24", "city")


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"^(?s:.*?)://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers the URL, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        found.append(F.when(inside & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def labelled_urls(like: DataFrame) -> DataFrame:
    """Hosts named after the labelled words, with ordinary paths: ``host``, ``path`` and ``label`` (1 block)."""
    words = [(word, 1.0) for word in BLOCKED_WORDS] + [(word, 0.0) for word in ALLOWED_WORDS]
    table = like.sparkSession.createDataFrame(words, "word string, label double")
    added = [F.concat(*x) for a in ADDED_WORDS for x in ((F.lit(a + "-"), "word"), ("word", F.lit("-" + a)), ("word", F.lit(a)))]
    names = table.select("label", F.explode(F.array("word", *added)).alias("name"))
    # Endings and prefixes are dealt out by hash, so that they say nothing about a site.
    frames = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in ("", "www.", "blog.", "m.") for b in (".example.com", ".example.org", ".example.net")))
    frame = F.get(frames, F.pmod(F.xxhash64("name"), F.lit(12)).cast("int"))
    path = F.concat(F.lit("/en/"), F.pmod(F.xxhash64("name", F.lit(1)), F.lit(50_000)).cast("string"))
    return names.withColumn("frame", frame).select(F.concat("frame.a", "name", "frame.b").alias("host"), path.alias("path"), "label")


def with_grams(urls: DataFrame) -> DataFrame:
    """Hashed counts of the character n-grams of ``host`` and ``path`` in ``features``."""
    text = F.concat(F.lit("^"), "host", F.lit("$"), "path")
    grams = [F.expr(f"transform(sequence(1, greatest(char_length(url_text) - {n - 1}, 1)), i -> substring(url_text, i, {n}))") for n in GRAM_SIZES]
    urls = urls.withColumn("url_text", text).withColumn("grams", F.concat(*grams))
    return HashingTF(numFeatures=N_FEATURES, inputCol="grams", outputCol="features").transform(urls).drop("url_text", "grams")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` has ``page_id`` and ``url``; ``labelled`` has ``host``, ``path`` and
    ``label`` (1 block) and holds a few thousand rows at most.  Returns one row
    per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (null if none
    covers the URL), ``score`` (probability of block by the classifier) and
    ``verdict``.  A null URL, or one without ``://``, has an empty host and path
    and is judged by the classifier.
    """
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(with_grams(labelled_urls(pages) if labelled is None else labelled))
    host, path = host_and_path("url")
    urls = with_grams(pages.select("page_id", host.alias("host"), path.alias("path")))
    score = F.get(vector_to_array("probability"), F.lit(1))
    judged = model.transform(urls).withColumn("score", score).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    verdict = F.coalesce(by_rule, F.when(F.col("score") >= MIN_SCORE, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", "score", verdict.alias("verdict"))
