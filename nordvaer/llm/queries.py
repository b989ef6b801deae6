"""The operators of this package over whole tables, with production settings.

Each query takes the session and the folder of tables and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordvaer.llm.chat import rotate_perspectives
from nordvaer.llm.decontaminate import find_contamination, is_contaminated
from nordvaer.llm.exact_dedup import exact_duplicates
from nordvaer.llm.labelled import held_out
from nordvaer.llm.license_scan import scan_licenses
from nordvaer.llm.line_dedup import remove_boilerplate
from nordvaer.llm.mixing import mix_sources
from nordvaer.llm.near_dedup import near_duplicates
from nordvaer.llm.periodic_runs import collapse_runs
from nordvaer.llm.quality import fit_quality, score_quality
from nordvaer.llm.ranked_search import rank_documents
from nordvaer.llm.substring_dedup import remove_repeated_passages
from nordvaer.llm.toxicity import fit_toxicity, score_toxicity
from nordvaer.llm.url_rules import judge_urls
from nordvaer.sources.tables import read_table

#: Crawl rules: host, path and verdict.
URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)"""


def perspective_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once per participant, with loss spans."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl rules allow each page."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.sql(URL_RULES))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def lines_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return remove_boilerplate(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality; ``predicted`` takes 0.3 and more as good."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; ``predicted`` takes 0.5 and more as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies and its number of links."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest, and digests of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item by their common words."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, and those whose notice it holds."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.share", "notices.share")), F.lit(0.0)).alias("score"))
