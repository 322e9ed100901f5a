"""Jobs that apply the operators to the whole tables of a folder.

Each takes ``(spark, data_dir)``, where the folder holds ``documents``,
``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet.  Most return
one row for each document, page or vector, with digests in place of texts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm import credentials, fingerprints, jaccard, lexical, mixing, pages, shards, substrings, tokens, toxicity, urls, vectors
from pricelab.sources.tables import table_path

#: Hosts and beginnings of paths whose pages are wanted, and those that are not; the longest that fits decides.
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def default_rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _sha256(text: Column | str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 13 words or more that an earlier one has."""
    found = substrings.remove_repeats(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"), F.size("factors").alias("n_factors"))


def token_round_trip(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Each document as byte-level BPE tokens, and decoded from them again."""
    found = tokens.round_trip(_read(spark, data_dir, "documents"), rank_file or default_rank_file())
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return found.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 of their word trigrams."""
    return jaccard.join(_read(spark, data_dir, "documents"), size=3, percent=90)


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Every document's place in randomly ordered shards, and its shard if there were one more."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    record = shards.shuffle(docs, shards=n_shards)
    text = F.encode("record.text", "UTF-8")
    return record.select(
        "record.doc_id", (F.coalesce(F.octet_length("record.text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.encode(F.lit(""), "UTF-8"))).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"), shards.shard_of(F.col("record.doc_id"), n_shards + 1).alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the ids is held out from training."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with target weights for the sources takes from each document."""
    mixed = mixing.mix(_read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def edit_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return fingerprints.edited_pairs(_read(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9."""
    return vectors.near_groups(_read(spark, data_dir, "embeddings"), 0.9)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    docs = _read(spark, data_dir, "documents")
    found = credentials.find(docs, credentials.learn(credentials.labelled_credentials(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != credentials.KINDS[3])
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, credentials.KINDS[:3]), _sha256(listed(base)).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = pages.extract(_read(spark, data_dir, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str, allow: Sequence[str] = ALLOWED_URLS, block: Sequence[str] = BLOCKED_URLS) -> DataFrame:
    """Whether each page's URL is allowed, by the rules or, where none fits, by models of what they decide."""
    return urls.judge(_read(spark, data_dir, "pages"), allow, block, ["page_id"])


def best_documents(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The documents that match each benchmark item best by its words."""
    return lexical.search(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), k)
