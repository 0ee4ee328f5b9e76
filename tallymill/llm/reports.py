"""Reports that run each operator with its production settings on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    avg,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from tallymill.llm import (
    decontamination,
    packing,
    quality,
    secret_scan,
    sharding,
    toxicity,
)
from tallymill.llm.corpus import (
    WHITESPACE_CHARS,
    select_document_texts,
    read_corpus_table,
)
from tallymill.llm.near_duplicates import near_duplicate_groups
from tallymill.llm.repeated_bytes import remove_repeated_bytes
from tallymill.llm.repeated_words import remove_repeated_words
from tallymill.llm.token_counts import count_tokens
from tallymill.llm.tokenizing import resolve_tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
NUM_FOLDS = 5


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, with each text's size and checksum."""
    docs = _read_documents(spark, data_dir)
    text_stats = select_document_texts(docs).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
    )
    return text_stats.join(sharding.assign_shards(docs, shards=16), "doc_id").select(
        *text_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte repeats and return per-document counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word repeats and return per-document counts and a hash of the remaining words."""
    normalized_text = trim(regexp_replace("text", f"[{WHITESPACE_CHARS}]+", " "))
    return remove_repeated_words(_read_documents(spark, data_dir), width=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items, split into questions and answers."""
    return decontamination.split_items(read_corpus_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contaminated document and benchmark item that leaked into it."""
    return decontamination.find_leaks(
        _read_documents(spark, data_dir), benchmark_items(spark, data_dir)
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing plan for the documents in ``data_dir`` (see ``build_packing_plan``)."""
    return build_packing_plan(_read_documents(spark, data_dir))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model, holding out one fifth of the documents.

    Documents labelled toxic are the positive examples. Labels of 0 are only used to estimate the
    class prior.
    """
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    toxic_ids = labels.where(col("toxic") == 1).select("doc_id")
    docs = _read_documents(spark, data_dir).where(~_is_held_out())
    return toxicity.train_toxicity(docs, toxic_ids, prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    scores = toxicity.score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    held_out = _is_held_out().alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted.alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of pattern-based findings, plus all detected spans.

    A pattern-based span covers the full match, so an assignment's span starts at the key name.
    """
    pattern_kinds = secret_scan.SECRET_KINDS[:3]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_match_span(finding: Column) -> Column:
        return struct(
            finding["match_start"].alias("start"),
            array_position(lit(list(secret_scan.SECRET_KINDS)), finding["kind"]).alias(
                "rank"
            ),
            finding["end"].alias("end"),
            finding["kind"].alias("kind"),
        )

    def format_spans(findings: Column) -> Column:
        matches = sort_array(transform(findings, to_match_span))
        spans = transform(
            matches, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        array_max("findings.bits").alias("max_guess_bits"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.75 over five-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), percent=75, shingle_words=5
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals and whether it passes the filter.

    A document is rejected if it has fewer than 50 words or more than half of its words are in
    repeats. The label model classifies the rest.
    """
    fails_base_rules = (col("n_words") < 50) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    return quality.score_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_base_rules.alias("base_failed"),
        (~fails_base_rules & col("good")).alias("kept"),
        "p_good",
    )
