"""Predefined queries that each apply one operator to a full table with production settings.

Each query takes `(spark, data_dir)` and returns a summary that is small enough to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    sort_array,
)

from tillflow.llm import (
    chat_format,
    corpus,
    decontamination,
    packing,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    token_files,
    url_filters,
)
from tillflow.llm.text import total_length
from tillflow.llm.tokenizing import vocabulary_path
from tillflow.workspace import generate_run_path

EOS_ID = 2
SHARD_COUNT = 8
URL_RULES = (
    url_filters.UrlRule("allow", "com"),
    url_filters.UrlRule("block", "example.com", "/en/"),
    url_filters.UrlRule("allow", "www.example.com", "/en/"),
    url_filters.UrlRule("block", "net", "/es/"),
    url_filters.UrlRule("block", "net", "/fr/"),
)


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the minimum-cost role repair to each conversation and render it as ChatML."""
    return chat_format.format_chats(corpus.read_conversations(spark, data_dir))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, how many words benchmark 10-grams cover and which items match."""
    contamination_df = decontamination.find_contamination(
        corpus.read_documents(spark, data_dir), corpus.read_benchmark(spark, data_dir)
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("spans").cast("long").alias("n_spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1,024-token sequences."""
    return pack(corpus.read_documents(spark, data_dir)).drop("ids")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token files, then read back each document's position and checksum."""
    path = generate_run_path(spark, "token-files")
    vocab_path = vocabulary_path("word_bpe_49k.json")
    token_files.write_token_files(
        corpus.read_documents(spark, data_dir), path, vocab_path, EOS_ID
    )
    decoded_df = token_files.read_token_files(spark, path)
    return decoded_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, rule failures and whether it passes the current policy."""
    documents = corpus.read_documents(spark, data_dir)
    metrics_df = quality_rules.write_quality_metrics(
        documents, generate_run_path(spark, "quality-ledger")
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failures"))
    return quality_rules.apply_policy(
        metrics_df.withColumn("base_failed", base_failed)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "policy_version", "failures"),
        *("n_lines", "n_letters", "n_capitals", "n_blocked_words"),
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional documents each policy would keep with each quality rule removed."""
    return quality_rules.compute_ablations(
        quality_rules.compute_quality_metrics(corpus.read_documents(spark, data_dir))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(corpus.read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


URL_RULE_VERDICTS_SQL = """
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), rests AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest FROM pages
), parts AS (
    SELECT page_id, split_part(split_part(rest, '#', 1), '?', 1) AS address,
        translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz') AS host,
        address[len(host) + 1:] AS path
    FROM rests
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC) = 1"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or by host reputation."""
    pages = corpus.read_pages(spark, data_dir)
    reputation = url_filters.fit_reputation(
        label_pages(pages, corpus.read_labels(spark, data_dir))
    )
    return url_filters.classify_urls(pages, reputation, URL_RULES)


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarize each document."""
    return substring_dedup.remove_duplicate_substrings(
        corpus.read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        total_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by bytes; `slot` is the position in the shard."""
    documents = corpus.read_documents(spark, data_dir)
    store = sharding.SlotMapStore(spark, generate_run_path(spark, "slot-map"))
    slot_map = store.balance(documents, SHARD_COUNT)
    return sharding.build_shard_manifest(documents, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def pack(documents: DataFrame) -> DataFrame:
    """Pack documents with the production vocabulary, including token ids and a CRC32 per chunk."""
    packed_df = packing.pack_documents(
        documents, vocabulary_path("byte_bpe_50k.json"), EOS_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join pages to document labels and return `url` and `bad` (low quality or toxic).

    The join key is the document id at the end of the URL path, as in `/en/825` or `/en/825.html`.
    """
    raw_doc_id = regexp_extract(
        url_filters.extract_path(col("url")), r"/([0-9]+)(\.html)?/?$", 1
    )
    urls_df = pages.select("url", raw_doc_id.try_cast("long").alias("doc_id"))
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    return urls_df.join(labels, "doc_id").select("url", is_bad.alias("bad"))
