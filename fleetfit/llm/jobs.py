"""Job entry points that run each corpus operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    flatten,
    lit,
    map_from_arrays,
    size,
)

from fleetfit.llm.domains import DomainModel, train_domain_model
from fleetfit.llm.exact_duplicates import exact_duplicates
from fleetfit.llm.fragments import resolve_tokenizer_path
from fleetfit.llm.hard_negatives import mine_hard_negatives
from fleetfit.llm.language_id import identify_languages, train_language_profiles
from fleetfit.llm.license_templates import GRANT_TEMPLATES, NOTICE_TEMPLATES
from fleetfit.llm.licenses import scan_licenses
from fleetfit.llm.mixing import fit_mixture
from fleetfit.llm.near_duplicates import find_near_duplicates
from fleetfit.llm.repeated_passages import remove_repeated_passages
from fleetfit.llm.sentencepiece_codec import encode_documents
from fleetfit.llm.sharding import assign_shards, document_size_bytes
from fleetfit.llm.spelling_variants import (
    find_spelling_variants,
    extract_word_occurrences,
)
from fleetfit.llm.token_files import read_token_files, write_token_files
from fleetfit.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from fleetfit.llm.vector_search import PivotIndex
from fleetfit.llm.vectors import quantize
from fleetfit.runtime import new_scratch_path
from fleetfit.sources.workspace import table_path

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MIN_PASSAGE_BYTES = 50
VECTOR_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
N_NEIGHBOURS = 5
N_SHARDS = 24
DOMAIN_WEIGHTS = {"clean": 0.95, "low_quality": 0.04, "toxic": 0.01}
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
N_FOLDS = 5
ANCHOR_SAMPLE_INTERVAL = 100
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_expr = "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint"
    return groups.selectExpr(
        "doc_id", fingerprint_expr, "component_id", "component_size"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return removal counts and a hash of the result."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir), MIN_PASSAGE_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document mentions and locate verbatim license grants."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    def is_verbatim_grant(match: Column) -> Column:
        return (match["template"] < len(GRANT_TEMPLATES)) & (
            size(match["verbatim"]) > 0
        )

    matches = col("matches")
    grants = F.filter(matches, is_verbatim_grant)
    grant_positions = flatten(grants["verbatim"])
    return scan_licenses(
        read_corpus_table(spark, data_dir), GRANT_TEMPLATES + NOTICE_TEMPLATES
    ).select(
        "doc_id",
        "n_words",
        size(grant_positions).cast("long").alias("n_base"),
        array_min(grant_positions).alias("first_word"),
        array_max(grant_positions).alias("last_word"),
        format_labels(grants).alias("base_labels"),
        format_labels(F.filter(matches, lambda match: ~match["overruled"])).alias(
            "labels"
        ),
        coalesce(array_max(matches["containment"]), lit(0.0)).alias("score"),
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vector_col = quantize("embedding", VECTOR_SCALE).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_col
    )
    return PivotIndex(vectors).top_k(
        vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), N_NEIGHBOURS
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_corpus_table(spark, data_dir)).drop("row_key")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with contiguous shards balanced by byte size."""
    doc_sizes = read_corpus_table(spark, data_dir).select(
        "doc_id",
        document_size_bytes().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return assign_shards(
        doc_sizes, N_SHARDS, col("size"), doc_sizes.columns
    ).selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> DomainModel:
    """Train a clean/low-quality/toxic document classifier from the ``labels`` table."""
    domain_expr = """CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality'
        WHEN quality = 1 AND toxic = 0 THEN 'clean' END AS domain"""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").selectExpr(
        "doc_id", domain_expr
    )
    return train_domain_model(docs, labels, list(DOMAIN_WEIGHTS))


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts to match the target domain weights."""
    docs = read_corpus_table(spark, data_dir)
    model = train_quality_model(docs, data_dir)
    posterior = map_from_arrays(lit(model.domains).cast("array<string>"), "posterior")
    posterior_cols = (
        coalesce(posterior[domain], lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    )
    mixture = fit_mixture(docs, model, DOMAIN_WEIGHTS)
    rates = mixture.rates.select(
        "row_key.doc_id", "n_rows", "n_tokens", *posterior_cols, "rate", "copies"
    )
    return rates.withColumn("converged", lit(mixture.converged))


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs, then validate and decode them."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return encode_documents(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    ).drop("text")


def binary_token_output(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to binary token files, read them back and return per-document metadata."""
    docs = read_corpus_table(spark, data_dir)
    output_path = out_dir or new_scratch_path(spark)
    write_token_files(
        docs,
        output_path,
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    stored_docs = read_token_files(spark, output_path, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the labels to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS == 0).alias("held_out")
    docs = read_corpus_table(spark, data_dir).select("doc_id", held_out, "text", "lang")
    profiles = train_language_profiles(docs.where("NOT held_out"))
    return identify_languages(docs, profiles).drop("text", "lang")


def hard_negative_mining(
    spark: SparkSession, data_dir: str, embeddings: DataFrame | None = None
) -> DataFrame:
    """Mine triplets for every 100th embedding, with negatives scoring just below each positive."""
    if embeddings is None:
        embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(
        embeddings, embeddings.where(col("vec_id") % ANCHOR_SAMPLE_INTERVAL == 0)
    )


def url_filtering(
    spark: SparkSession, data_dir: str, listed: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the site rules, then the ``blocked_urls`` blocklist."""
    if listed is None:
        listed = read_corpus_table(spark, data_dir, "blocked_urls")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return (
        classify_urls(pages, listed, URL_RULES).select("page.page_id", "*").drop("page")
    )


def spelling_variant_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant in the corpus to its much more frequent canonical form."""
    return find_spelling_variants(
        extract_word_occurrences(read_corpus_table(spark, data_dir))
    )


JOBS = (
    simhash_near_dedup,
    suffix_array_dedup,
    license_scan,
    exact_dedup,
    exact_top_k_search,
    byte_balanced_shards,
    domain_mixing,
    sentencepiece_encoding,
    binary_token_output,
    language_identification,
    hard_negative_mining,
    url_filtering,
    spelling_variant_grouping,
)
