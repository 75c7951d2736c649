"""Jobs that run the corpus operators on a directory of tables and return results with a flat schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpay.llm import credential_parts, identifiers
from cohortpay.llm.credentials import find_secrets
from cohortpay.llm.decontamination import find_contamination, flag_documents
from cohortpay.llm.documents import assign_fold
from cohortpay.llm.jaccard_join import jaccard_components
from cohortpay.llm.language_model import score_documents
from cohortpay.llm.mixing import plan_mix
from cohortpay.llm.personal_data import find_personal_data
from cohortpay.llm.quality import QUALITY_THRESHOLD, QualityModel
from cohortpay.llm.token_files import read_token_files, write_token_files
from cohortpay.llm.vector_search import ApproximationFile, quantise_embeddings
from cohortpay.sources.scratch import create_scratch_folder
from cohortpay.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a copy of a benchmark item, and which item."""
    docs = read_table(spark, data_dir, "documents")
    return flag_documents(
        docs, find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 80% of them."""
    held_out = assign_fold(5) == 1
    scores = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents"))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the documents and labels in ``data_dir``, holding out 25% of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_label_is_held_out())
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document from the labels of its nearest neighbours."""
    scores = fit_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product of each embedding whose id is a multiple of ``query_every``."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return ApproximationFile.build(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 80% on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, ordered by kind and then by position."""
    doc_spans = find_personal_data(read_table(spark, data_dir, "documents")).spans
    return _summarise_spans(
        doc_spans, identifiers.KINDS, identifiers.KINDS, order=("rank", "start")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets and their associated credential parts in each document, ordered by position."""
    doc_spans = find_secrets(read_table(spark, data_dir, "documents"))
    return _summarise_spans(
        doc_spans,
        credential_parts.KINDS,
        credential_parts.CERTAIN_KINDS,
        order=("start", "rank"),
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents to token files and list the files' contents."""
    return export_and_list(read_table(spark, data_dir, "documents"), output_dir)


def export_and_list(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files, by default to scratch space, and read back each document's offset and checksum."""
    export_dir = output_dir or create_scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, export_dir)
    exported = read_token_files(docs.sparkSession, export_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _label_is_held_out() -> Column:
    return assign_fold(4) == 2


def _summarise_spans(
    doc_spans: DataFrame,
    kinds: Sequence[str],
    counted_kinds: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return counts and a checksum of the ``certain`` spans, and all spans as comma-separated ``kind:start:end``."""

    def to_sortable_struct(span: Column) -> Column:
        sort_keys = {
            "rank": F.array_position(F.lit(list(kinds)), span["kind"]),
            "start": span["start"],
        }
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(sort_keys[key].alias(key) for key in order),
            span["end"].alias("end"),
            label.alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["label"], ","
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    counts = (
        F.size(certain_spans) - F.size(F.array_remove(certain_spans["kind"], kind))
        for kind in counted_kinds
    )
    return doc_spans.select(
        "doc_id",
        *(
            count.cast("long").alias(f"n_{kind}")
            for kind, count in zip(counted_kinds, counts, strict=True)
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
