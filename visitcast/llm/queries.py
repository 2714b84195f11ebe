"""Predefined corpus queries. Each applies one operator to a whole table and reports hashes instead of full text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from visitcast.functions import sql
from visitcast.llm import (
    decontamination,
    html_extraction,
    licenses,
    line_dedup,
    packing,
    pii,
    search,
    simhash,
    suffix_dedup,
    toxicity,
)
from visitcast.llm.tables import read_table, read_texts

# Selects the third of the labeled documents that is held out from toxicity lexicon training.
HOLDOUT_PREDICATE = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 = 1"

# Notice phrases whose occurrences are counted by ``license_report``.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")

# ``nearest_vectors`` uses every vector whose id is a multiple of this as a query.
QUERY_STRIDE = 20


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in substrings (50+ bytes) duplicated from an earlier document, and hash the rest."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def trained_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Fit the toxicity lexicon on the training split of the labeled documents.

    Training starts from an empty lexicon so that hand-picked terms cannot inflate holdout performance. The built-in
    lexicon is used only as a fallback when no terms are learned.
    """
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    lexicon = toxicity.fit_lexicon(
        read_texts(spark, data_dir), train_labels, toxicity.Lexicon(weights={})
    )
    return lexicon if lexicon.weights else toxicity.Lexicon()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and holdout flag."""
    return toxicity.score_toxicity(
        read_texts(spark, data_dir), trained_lexicon(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {sql.double(toxicity.THRESHOLD)}) AS predicted",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = html_extraction.extract_main_text(
        read_texts(spark, data_dir, "pages", "page_id")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def piece_report(docs: DataFrame) -> DataFrame:
    """Pack documents and return the pieces, with a checksum in place of the token ids."""
    return packing.pack_documents(docs).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position after packing into 1,024-token sequences that match the corpus's source mixture."""
    return piece_report(read_texts(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors of every twentieth embedding, by inner product after quantization."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"))
    return search.top_k(vectors.filter(f"id % {QUERY_STRIDE} = 0"), vectors)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, restrictiveness score and ``BASE_NOTICES`` match positions."""
    base_notices = expr(
        f"filter(notices, notice -> {sql.is_in('notice.phrase', BASE_NOTICES)})"
    )
    return (
        licenses.scan_licenses(read_texts(spark, data_dir))
        .withColumn("base", base_notices)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_texts(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that appear in ten or more documents, and hash the remaining text."""
    cleaned = line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, either verbatim or with altered numbers, names and units."""
    return decontamination.score_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's standard-format PII spans, plus all spans as kind:start:end."""
    docs = read_texts(spark, data_dir)
    detections = pii.find_personal_data(
        docs, pii.fit_tagger(pii.bootstrap_examples(docs))
    )
    format_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return detections.withColumn(
        "base", expr("filter(spans, span -> span.is_standard)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in pii.PII_TYPES
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
