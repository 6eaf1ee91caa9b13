"""Queries that run each corpus operator on a data directory's tables with production parameters."""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tagflow.llm.bpe import decode_ids, encode_texts
from tagflow.llm.chat import format_conversations, parse_turns, extract_trained_texts
from tagflow.llm.crf import LanguageModel
from tagflow.llm.hamming_search import find_nearest_codes, sign_code
from tagflow.llm.html_text import extract_main_text
from tagflow.llm.language import identify_languages, train_language_model
from tagflow.llm.lexical_search import TERM, rank_documents
from tagflow.llm.licenses import scan_licenses
from tagflow.llm.merkle import (
    build_manifest,
    compute_root_from_proof,
    hash_leaf,
    proof_digest,
)
from tagflow.llm.packing import pack_best_fit
from tagflow.llm.piece_sampling import sample_pieces
from tagflow.llm.repeats import remove_repeats
from tagflow.llm.simhash import near_duplicate_groups
from tagflow.llm.token_pieces import token_pieces
from tagflow.llm.vector_search import find_nearest_vectors, usable
from tagflow.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
REPEAT_BYTES = 200
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Columns hashed into a document's Merkle leaf, ahead of its text.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match and its comma-separated licence notices."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.withColumn("notices", array_join("notices", ","))


def is_held_out() -> Column:
    """Flag a quarter of the documents as the holdout set by id hash. Null ids are not held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_on_training_split(docs: DataFrame) -> LanguageModel:
    return train_language_model(docs.filter(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, fit_on_training_split(docs)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("lang_spans").alias("n_spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest sign codes by Hamming distance for each vector id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes = vectors.filter(isnotnull(usable(col("embedding")))).select(
        "vec_id", sign_code(col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, codes.filter(col("vec_id") % 50 == 0), k=10)


HAMMING_NEIGHBOURS_SQL = """
WITH codes AS (
    SELECT vec_id,
           min(array_to_string([if(x > 0, '1', '0') FOR x IN embedding], '')) AS code
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
    GROUP BY vec_id
)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY hamming(q.code, c.code), c.vec_id)::INT
           AS rank,
       c.vec_id,
       hamming(q.code, c.code)::INT AS distance
FROM codes q JOIN codes c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY rank <= 10
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches found by inner product for each vector id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample one segmentation per document and flag whether it decodes to the original text."""
    docs = read_table(spark, data_dir, "documents")
    sampled_df = sample_pieces(docs, get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return sampled_df.select("doc_id", size("ids").alias("n_pieces"), "ids", "lossless")


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a sequence and offset, replacing its token ids with a checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = token_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    checksummed_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_best_fit(checksummed_df, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences, returning one row per piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication stats and a digest of the remaining text."""
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text, with its loss spans."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span texts parsed from the output."""
    formatted = col("formatted")
    parsed_df = format_conversations(turns).select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        array_join(extract_trained_texts(formatted, col("loss_spans")), "").alias(
            "trained"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    turn_texts = transform(
        "turns", lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_texts, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item by lexical match score."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, items, k=10)


_TERMS_SQL = f"""
unnest(regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{TERM}'))"""

BENCHMARK_MATCHES_SQL = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM counts),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, docs),
lengths AS (
    SELECT doc_id, 25 + 75 * sum(tf) * docs // terms AS m
    FROM counts, corpus GROUP BY doc_id, docs, terms),
asked AS (SELECT item_id, {_TERMS_SQL} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf hash, source subroot, corpus root and inclusion proof."""
    leaf = hash_leaf(*LEAF_COLUMNS, "text").alias("leaf")
    return build_manifest(
        read_table(spark, data_dir, "documents").select("doc_id", "source", leaf)
    )


def verify_delivery(docs: DataFrame, delivered_column: str) -> DataFrame:
    """Build the documents' manifest and verify each delivered text against its inclusion proof."""
    leaves = docs.select(
        "doc_id",
        "source",
        hash_leaf(*LEAF_COLUMNS, "text").alias("leaf"),
        hash_leaf(*LEAF_COLUMNS, delivered_column).alias("delivered"),
    )
    recomputed_df = build_manifest(leaves).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest().alias("proof_sha256"),
        compute_root_from_proof(col("delivered")).alias("folded_root"),
    )
    return recomputed_df.withColumn("verified", col("folded_root") == col("root"))


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded_df = encode_texts(read_table(spark, data_dir, "documents"), tokenizer_path)
    return decode_ids(encoded_df, tokenizer_path).select(
        "doc_id",
        floor(length("ids") / 4).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
