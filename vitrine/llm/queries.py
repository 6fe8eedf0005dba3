"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder, runs one operator over its
whole table and returns a row per record with digests of what it made.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import chat, decontamination, filter_audit, near_duplicates, packing, quality_classifier, quality_rules, repeated_passages
from vitrine.llm import sharding, token_files, toxicity, url_filters
from vitrine.llm.common import shared_path

#: Host and path rules of the crawl, with their verdicts.
CRAWL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


#: Labels are learned from the ids of all folds but one, which is held out.
def fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the figures they rest on."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    rules = url_filters.rule_table(spark, CRAWL_RULES + [(word, "block") for word in url_filters.SPAM_WORDS])
    judged = url_filters.judge_urls(_table(spark, folder, "pages"), rules)
    named = F.contains("rule", F.lit("/"))
    return judged.select("page_id", "host", "path", F.when(named, F.col("rule")).alias("rule"), "verdict",
                         F.when(~named, F.col("rule")).alias("host_word"))


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of the logged conversations, without snapshots of longer ones."""
    return chat.format_conversations(_table(spark, folder, "conversations"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there, shards near equal in bytes."""
    rows = sharding.assign_shards(_table(spark, folder, "documents"), shared_path(spark, "shards"), shards=24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                       F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and digests what is read back."""
    path = shared_path(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pieces_of(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the packed training windows."""
    pieces = packing.packed_pieces(packing.pack_documents(docs, _tokenizer(), end_id=1))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens, one row per piece."""
    return pieces_of(_table(spark, folder, "documents"))


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    rows = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def _with_verdict(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.withColumns({"held_out": held_out, "predicted": (F.col("score") >= 0.5).cast("int")})


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by the byte network."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    network = quality_classifier.fit_network(docs, labels, learn_from=fold(3) != 1)
    return _with_verdict(quality_classifier.score_quality(docs, network), fold(3) == 1).select("doc_id", "held_out", "score", "predicted")


def toxicity_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each document is toxic, by its toxic passages."""
    lexicon = toxicity.fit_lexicon(docs, labels, learn_from=fold(5) != 0)
    return _with_verdict(toxicity.score_toxicity(docs, lexicon), fold(5) == 0).select("doc_id", "held_out", "score", "predicted", "passages")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, with the passages they rest on."""
    return toxicity_of(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 percent or more."""
    return near_duplicates.near_duplicate_components(_table(spark, folder, "documents"), n=4, percent=85)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that repeat anywhere."""
    rows = repeated_passages.cut_repeated_passages(_table(spark, folder, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each order of applying them, by language."""
    failures = filter_audit.text_filter_failures(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.filter_interactions(failures)
