"""Queries that apply each operator to a full corpus table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.bpe import BytePairCodec, encode_documents, get_tokenizer_path
from wattloom.llm.chat import (
    format_conversations,
    compute_round_trip_digests,
    text_to_parts,
)
from wattloom.llm.collocations import get_top_collocations, mine_collocations
from wattloom.llm.embedding_dedup import find_near_duplicate_vectors
from wattloom.llm.language_id import train_language_id
from wattloom.llm.neighbours import find_nearest_neighbours
from wattloom.llm.packing import assemble_sequences, chunk_documents, harmonic_pack
from wattloom.llm.page_labels import is_junk_page
from wattloom.llm.prefix_trie import build_trie, compute_terminal_digests
from wattloom.llm.quality import QualityModel, build_quality_features, train_quality
from wattloom.llm.sharding import shard_by_bytes
from wattloom.llm.simhash import find_near_duplicate_groups
from wattloom.llm.tables import read_corpus_table
from wattloom.llm.toxicity import ToxicityModel, train_toxicity
from wattloom.llm.url_filter import UrlRule, classify_urls

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_ID = 2048, 1
SCORE_THRESHOLD = 0.3
N_SHARDS = 8
N_NEIGHBOURS, QUERY_ID_STEP = 20, 20
MIN_COSINE = 0.9
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
MAX_PHRASES_PER_LANGUAGE = 2000

# Holdout folds used only for evaluation, as (fold, n_folds). A document is held out if crc32(doc_id) % n_folds == fold.
HELD_OUT_FROM_TOXICITY = (2, 4)
HELD_OUT_FROM_QUALITY = (0, 5)
HELD_OUT_FROM_LANGUAGES = (0, 5)

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, and compute round-trip digests of the output."""
    return compute_round_trip_digests(
        format_conversations(conversations.withColumn("parts", text_to_parts("text")))
    )


def compute_trie_digests(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the nodes from ``build_trie``, each with a digest of the conversation IDs that end at it."""
    trie = build_trie(turns, conversations)
    nodes = trie.nodes.join(compute_terminal_digests(trie.endings), "node", "left")
    ends_digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        ends_digest,
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def _scores_to_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the documents, excluding held-out ``toxic`` labels."""
    train_labels = labels.filter(~_is_in_fold(*HELD_OUT_FROM_TOXICITY))
    return train_toxicity(
        documents, train_labels.select("doc_id", F.col("toxic").alias("label"))
    )


def fit_quality_model(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on ``build_quality_features`` output, using non-held-out documents with ``quality`` 1 as positives."""
    return train_quality(
        features,
        labels.filter(~_is_in_fold(*HELD_OUT_FROM_QUALITY) & (F.col("quality") == 1)),
    )


def _tokenize_and_chunk(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return chunk_documents(
        documents,
        BytePairCodec(get_tokenizer_path(TOKENIZER, tokenizer_dir)),
        SEQUENCE_TOKENS,
        END_ID,
    )


def build_token_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build packed training sequences with the same layout as ``build_packing_layout``."""
    return assemble_sequences(
        harmonic_pack(_tokenize_and_chunk(documents, tokenizer_dir), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token IDs."""
    chunks = _tokenize_and_chunk(documents, tokenizer_dir)
    digests = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return harmonic_pack(digests, SEQUENCE_TOKENS)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(turns.withColumn("parts", text_to_parts("text")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(documents, read_corpus_table(spark, data_dir, "labels"))
    return _scores_to_predictions(
        model.score(documents), _is_in_fold(*HELD_OUT_FROM_TOXICITY)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. ``is_trained`` is false if no documents were trusted."""
    features = build_quality_features(read_corpus_table(spark, data_dir, "documents"))
    model = fit_quality_model(features, read_corpus_table(spark, data_dir, "labels"))
    predictions = _scores_to_predictions(
        model.score(features), _is_in_fold(*HELD_OUT_FROM_QUALITY)
    )
    return predictions.withColumn("is_trained", F.lit(model.n_trusted > 0))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum.

    Shards are balanced by byte size, so changing the shard count can move any row and ``grown_shard`` is always null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", checksum.alias("text_crc32")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shard_by_bytes(documents, N_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose ID is a multiple of ``QUERY_ID_STEP``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return find_nearest_neighbours(embeddings, queries, N_NEIGHBOURS).neighbours


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL. URL templates are learnt from the junk labels of the fetched pages."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        is_junk_page(F.col("html")),
        URL_RULES,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence packing layout for all documents."""
    return build_packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return all documents as packed sequences of token IDs."""
    return build_token_sequences(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign whole documents to shards of approximately equal byte size."""
    return shard_by_bytes(read_corpus_table(spark, data_dir, "documents"), N_SHARDS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    codec = BytePairCodec(get_tokenizer_path(TOKENIZER, tokenizer_dir))
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), codec
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SHINGLE_WORDS,
        MAX_DIFFERING_BITS,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with the savings from prefix sharing across its subtree."""
    return compute_trie_digests(read_corpus_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(*HELD_OUT_FROM_LANGUAGES)
    predictions = train_language_id(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring bigram and trigram collocations for each language."""
    collocations = mine_collocations(read_corpus_table(spark, data_dir, "documents"))
    return get_top_collocations(collocations, MAX_PHRASES_PER_LANGUAGE)
