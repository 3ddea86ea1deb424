"""The corpus jobs over whole tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.byte_pairs import build_lexicon, decode_ids, encode_texts
from reelrank.llm.decontamination import benchmark_overlap
from reelrank.llm.licenses import find_licenses
from reelrank.llm.mixing import mix_sources
from reelrank.llm.near_duplicates import near_duplicate_classes as _near_duplicate_classes
from reelrank.llm.periodic_runs import collapse_periodic_runs
from reelrank.llm.personal_data import BASE_KINDS, KINDS, personal_data_spans
from reelrank.llm.quality_model import score_quality
from reelrank.llm.quality_rules import judge_quality
from reelrank.llm.ranked_search import best_documents
from reelrank.llm.repeated_passages import remove_repeated_passages
from reelrank.llm.toxicity import score_toxicity
from reelrank.llm.url_filter import judge_urls

#: Scores from which a text counts as good, or as toxic.
MIN_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return _near_duplicate_classes(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from each document."""
    mix = mix_sources(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that also stand in a benchmark item, with a digest of those items."""
    found = benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts, all spans, and a digest of the pattern-based ones."""
    found = personal_data_spans(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts[: len(BASE_KINDS)], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), *counts[len(BASE_KINDS) :]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of the voting quality rules for every document."""
    return judge_quality(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )


def _fold(folds: int) -> Column:
    """Fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _with_verdict(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    held_out = _fold(5) == 0
    return _with_verdict(score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out)), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out."""
    held_out = _fold(4) == 2
    return _with_verdict(score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out)), held_out)


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document declares."""
    return find_licenses(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a crawl should keep each page, by its URL alone."""
    return judge_urls(table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses as a repeat of earlier ones, with a digest of the rest."""
    cut = remove_repeated_passages(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of each text: their number, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda x: F.struct(x["length"], -x["start"], -x["period"])))
    written = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("_longest"),
        F.sha2(F.concat_ws("", written), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", (-F.col("_longest.col2")).alias("start"), F.col("_longest.length"), (-F.col("_longest.col3")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.col3").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def token_ids(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of each document, with digests of their ids and of the text that these decode to.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names, unless another is given.
    """
    docs = table(spark, data_dir, "documents")
    lexicon = build_lexicon(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    both = decode_ids(encode_texts(docs, lexicon), lexicon)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
