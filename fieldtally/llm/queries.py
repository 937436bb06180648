"""Predefined reports, each applying one operator to a whole table in a corpus folder.

Reports return digests instead of texts, token ids and other large results, so that two runs or two
copies of a corpus can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import bpe
from fieldtally.llm.columns import utf8_bytes
from fieldtally.llm.decontamination import find_contamination
from fieldtally.llm.language import identify_language, train_language_model
from fieldtally.llm.near_duplicates import near_duplicate_groups
from fieldtally.llm.repeats import remove_repeats
from fieldtally.llm.secrets import BASE_RULES, find_secrets
from fieldtally.llm.sharding import assign_shards, rebalance, record_size
from fieldtally.llm.toxicity import score_toxicity, train_toxicity_model
from fieldtally.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_rules,
    weak_labels,
)
from fieldtally.sources.locations import open_location
from fieldtally.sources.workspace import new_work_folder

TOXIC_SCORE = 0.7
SHARDS = 16
LISTED_URL_RULES = (
    ListedRule(BLOCK, "net"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document match a benchmark 10-gram, and from which items."""
    matches = find_contamination(
        _read_texts(spark, source), read_table(spark, source, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third as a test set."""
    held_out = _fold(3) == 1
    texts = _read_texts(spark, source)
    model = train_toxicity_model(
        texts, read_table(spark, source, "labels").where(~held_out)
    )
    return score_toxicity(texts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter as a test set."""
    held_out = _fold(4) == 2
    docs = read_table(spark, source, "documents")
    predictions = identify_language(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by the listed rules, falling back to rules mined from all pages."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, LISTED_URL_RULES, mine_rules(weak_labels(pages, LISTED_URL_RULES))
    )
    mined_rule = F.array_join("mined_rule", " ").alias("mined_rule")
    return classified.select("page_id", "host", "path", "rule", "verdict", mined_rule)


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicate_groups(_read_texts(spark, source))


def token_digests(
    spark: SparkSession, source: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(vocabulary_path)
    token_ids = F.col("token_ids")
    return bpe.encode(_read_texts(spark, source), vocabulary).select(
        "doc_id",
        _array_size(token_ids).alias("n_tokens"),
        _list_digest(token_ids).alias("ids_sha256"),
        F.sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occurred earlier."""
    return remove_repeats(_read_texts(spark, source)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_layout(
    spark: SparkSession, source: str, map_folder: str | None = None
) -> DataFrame:
    """Assign documents to 16 shards of similar byte size; ``slot`` is the position in the shard.

    The slot map is saved as the next version in ``map_folder``, by default a new working folder.
    """
    texts = _read_texts(spark, source)
    slot_map = rebalance(
        texts, SHARDS, map_folder or new_work_folder(spark, "slot-maps")
    )
    with_stats = texts.withColumns(
        {"size": record_size("text"), "text_crc32": F.crc32(utf8_bytes("text"))}
    )
    return assign_shards(with_stats, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-kind counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, source)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _list_digest(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from a corpus folder, or from a database given as ``catalog:<name>``."""
    return open_location(spark, source).read(name)


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _fold(num_folds: int) -> Column:
    """Assign a document to a fold by hashing its id. Null ids go to the first fold."""
    return F.crc32(utf8_bytes(F.col("doc_id").cast("string"))) % num_folds


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)
