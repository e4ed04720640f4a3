"""The text operators applied to the tables of one data folder.

Each function takes the session and the folder that holds the tables as
Parquet, and returns one row for each document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.llm import (
    decontamination,
    embeddings,
    html_text,
    languages,
    licences,
    packing,
    quality,
    simhash,
    token_files,
    toxicity,
    warc,
)
from gaffer.llm.common import fold_of, labelled_sample, saved, thinned
from gaffer.session import new_run_folder

#: Labelled or sampled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: A score from which a document takes label 1.
DECISION = 0.7
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _judged(scored: DataFrame, held_out) -> DataFrame:
    predicted = (F.col("score") >= DECISION).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; fold 1 of 3 is held out from learning the lexicon."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    known = labels.where(fold_of("doc_id", 3) != 1)
    lexicon = toxicity.learn_lexicon(labelled_sample(docs, known, "toxic", SAMPLE_ROWS))
    return _judged(toxicity.score_toxicity(docs, lexicon), fold_of("doc_id", 3) == 1)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel | None:
    """Quality classifier from trusted good documents and unlabelled text; fold 2 of 4 is held out."""
    known = labels.where(fold_of("doc_id", 4) != 2)
    mixed = docs.where(fold_of("doc_id", 4) != 2).select("doc_id")
    few = F.broadcast(thinned(mixed, "doc_id", SAMPLE_ROWS))
    unlabelled = docs.select("doc_id", "text").join(few, "doc_id", "left_semi")
    return quality.learn_quality(saved(labelled_sample(docs, known, "quality", SAMPLE_ROWS), "quality"), unlabelled)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality_model(docs, table(spark, data_dir, "labels")))
    return _judged(scored, fold_of("doc_id", 4) == 2)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read all records back through the index."""
    folder = new_run_folder(spark, "warc")
    index = warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model(docs: DataFrame) -> languages.LanguageModel | None:
    """Trigram likelihoods from documents with a known language; fold 1 of 3 is held out."""
    known = docs.where("lang is not null").where(fold_of("doc_id", 3) != 1).select("doc_id", "lang")
    few = F.broadcast(thinned(known, "doc_id", SAMPLE_ROWS).distinct())
    texts = docs.select("doc_id", "text").join(few, "doc_id")
    return languages.learn_languages(texts.select("text", F.col("lang").alias("label")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    docs = table(spark, data_dir, "documents")
    found = languages.identify_languages(docs, language_model(docs))
    return found.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "shares")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = table(spark, data_dir, "documents")
    return licences.find_licences(docs, licences.learn_licences(docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048, with a checksum of each piece's ids."""
    pieces = packing.pack(table(spark, data_dir, "documents"), default_tokenizer(), SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to binary files and read them back: place, length and checksum of each."""
    folder = new_run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = token_files.write_tokens(table(spark, data_dir, "documents"), tokenizer, folder)
    n_tokens = F.expr("octet_length(ids) div 4").cast("long")
    return token_files.read_tokens(index, folder).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = decontamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("row").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, data_dir, "pages"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embeddings.near_vectors(table(spark, data_dir, "embeddings"), 0.95)


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    grouped = simhash.simhash_groups(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
