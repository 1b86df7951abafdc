"""Predefined queries, each applying one operator to full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.functions.columns import with_costly
from corridora.llm import neighbours, packing, pii, simhash, token_store, toxicity, warc
from corridora.llm.decontamination import with_benchmark_matches
from corridora.llm.language_model import fit_language_model, compute_pseudo_likelihoods
from corridora.llm.licences import detect_licences
from corridora.llm.pii_finders import BASE_KINDS
from corridora.llm.tokens import ID_TYPE, encode_documents
from corridora.session import checkpoint, new_scratch_path, repartition_if_small
from corridora.sources.tables import read_table

_MIN_SCAN_TASK_BYTES = 4 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is too small for the scan to use all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, table), _MIN_SCAN_TASK_BYTES
    )


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC files, read them back, and return each page's record metadata."""
    folder = folder or new_scratch_path(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    digests = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": warc.payload_digest("payload"),
    }
    records_df = warc.read_warc(spark, folder).withColumns(digests)
    records_df = checkpoint(
        records_df.select("record_id", "record_type", "refers_to", *digests)
    )
    return warc.resolve_revisits(records_df, list(digests)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        *digests,
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a checksum of its base spans."""
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    spans_df = with_costly(
        docs_df, spans=pii.detect_pii_spans(pii.fit_span_classifier(docs_df))
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return spans_df.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(pii.format_spans(base_spans), 256).alias("base_sha256"),
        pii.format_spans("spans").alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index ``embeddings`` and find the 20 nearest neighbours for each id divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.where(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(embeddings_df), queries_df, k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.group_near_duplicates(read_corpus(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with :func:`toxicity_model` and flag those in the holdout set."""
    result = toxicity.score_toxicity(toxicity_model(spark, data_dir)).alias("found")
    spans = F.transform(
        "found.spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return (
        read_corpus(spark, data_dir)
        .select("doc_id", result)
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "found.score",
            (F.col("found.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
            F.array_join(spans, ",").alias("spans"),
        )
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on 75% of ``labels``; the rest is held out for evaluation."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(docs_df, labels_df.where(~_is_held_out()))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contamination per document: the ``benchmark`` match count and the closest match."""
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    matched_df = with_benchmark_matches(
        docs_df, read_table(spark, data_dir, "benchmark")
    )
    return matched_df.withColumn("closest", F.get("matches", 0)).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        "closest.*",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and token id checksum."""
    pieces_df = packing.split_into_pieces(
        encode_documents(read_corpus(spark, data_dir))
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document declares and the category of the most restrictive one."""
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    return with_costly(docs_df, terms=detect_licences()).select(
        "doc_id",
        F.array_join("terms.licences", ",").alias("licences"),
        "terms.category",
        F.array_join("terms.sentences", ",").alias("sentences"),
        F.size("terms.unknown").alias("n_unknown"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on ``documents`` and use it to score each document."""
    docs_df = read_corpus(spark, data_dir)
    return compute_pseudo_likelihoods(docs_df, fit_language_model(docs_df))


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token ids of ``documents`` in ``doc_id`` order and read them back.

    Returns each document's start offset, token count and checksum.
    """
    folder = folder or new_scratch_path(spark)
    token_store.write_tokens(read_table(spark, data_dir, "documents"), folder)
    return token_store.read_tokens(spark, folder).select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / ID_TYPE.itemsize).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
