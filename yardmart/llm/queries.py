"""Predefined queries that run each corpus operator on a full table in a data directory."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from yardmart.llm.bpe import Vocabulary, round_trip
from yardmart.llm.inputs import (
    read_documents,
    is_held_out,
    tokenizer_file,
    read_training_labels,
)
from yardmart.llm.licenses import scan_licenses
from yardmart.llm.minmax import MinMaxScheme
from yardmart.llm.near_duplicates import group_near_duplicates
from yardmart.llm.neighbours import nearest_neighbours
from yardmart.llm.packing import pack_documents
from yardmart.llm.secret_examples import generate_synthetic_findings
from yardmart.llm.secret_scan import find_secrets, train_secret_filter
from yardmart.llm.sharding import assign_shards
from yardmart.llm.similar_vectors import group_similar_vectors
from yardmart.llm.toxicity import score_toxicity, train_toxicity
from yardmart.llm.url_filter import UrlRule, apply_url_rules
from yardmart.runtime import materialize_scratch_table
from yardmart.sources.feeds import read_table

SHARDS = 24
URL_RULES = (
    UrlRule.site("allow", "com", "/"),
    UrlRule.site("block", "example.com", "/en/"),
    UrlRule.site("allow", "www.example.com", "/en/"),
    UrlRule.site("block", "net", "/es/"),
    UrlRule.site("block", "net", "/fr/"),
)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out labels."""
    corpus = read_documents(spark, sf_dir)
    scored = score_toxicity(
        corpus, train_toxicity(corpus, read_training_labels(spark, sf_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, defaulting to allow."""
    verdicts = apply_url_rules(read_table(spark, sf_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards whose row counts differ by at most one."""
    content = coalesce("text", lit("")).cast("binary")
    digests = read_documents(spark, sf_dir).select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    # A sort reads its input twice, so materialize the digests to avoid rescanning the texts.
    sharded = assign_shards(materialize_scratch_table(digests), SHARDS)
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with a Jaccard similarity of at least 0.8 on two-word shingles."""
    scheme = MinMaxScheme(shingle_words=2, similarity=0.8)
    return group_near_duplicates(read_documents(spark, sf_dir), scheme).drop("n_rows")


def _components_sql(nodes_sql: str, edges_sql: str) -> str:
    """Build SQL that maps each ``id`` to its ``component_id``. Edges must be symmetric."""
    return f"""
    WITH RECURSIVE links(id, other) AS MATERIALIZED ({edges_sql}), reached(id, other) AS (
        SELECT id, id FROM ({nodes_sql}) AS nodes(id)
        UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
    )
    SELECT id, min(other) AS component_id, id = min(other) AS kept FROM reached GROUP BY id
    """


DOCUMENT_GROUPS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, if(len(words) = 1, 2, len(words))), lambda place: words[place : place + 1]
    )) AS shingles, len(shingles) AS n_shingles
    FROM texts
), members AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), near AS (
    SELECT one.doc_id, other.doc_id
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY ALL
    HAVING 100 * count(*) >= 80 * (max(one.n_shingles + other.n_shingles) - count(*))
)
SELECT doc_id, n_shingles, component_id, kept
FROM sets JOIN ({_components_sql("SELECT doc_id FROM sets", "FROM near")}) ON id = doc_id
"""


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return group_similar_vectors(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.9
    )


VECTOR_GROUPS_SQL = f"""
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda part: coalesce(isfinite(part), false)))
        AND list_bool_or(list_transform(embedding, lambda part: part != 0))
), near AS (
    SELECT one.vec_id, other.vec_id AS other
    FROM usable AS one JOIN usable AS other ON one.vec_id != other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9
)
SELECT id AS vec_id, (SELECT count(*) FROM near WHERE vec_id = id) AS n_links, component_id, kept
FROM ({_components_sql("SELECT vec_id FROM embeddings", "FROM near")})
"""


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the license text matches in each document, with their positions."""
    return scan_licenses(read_documents(spark, sf_dir))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate credentials in each document, using the ``source`` column as the file path."""
    classifier = train_secret_filter(generate_synthetic_findings(spark))
    return find_secrets(read_documents(spark, sf_dir), classifier, path="source")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.read(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return round_trip(read_documents(spark, sf_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split all documents into sequences with power-of-two lengths of up to 1024 tokens."""
    sequences = pack_documents(
        read_documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json")
    )
    return sequences.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", lit(0).cast("long").alias("offset"), "slot"),
    )
