"""Ready-made jobs: each applies one operator to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import chat, clusters, html, jaccard, language, mixing, neardup, neighbours, packing, perplexity, personal, phrases, quality
from headway.llm.common import use_checkpoints
from headway.sources.tables import read_table

LEARN_FOLDS = 5
SEQUENCE_TOKENS = 1024
MARGINS = ("source", "lang", "topic")
# Half of the kept tokens are English; other languages, sources and topics are evened out a little.
SHARES = {"lang": {"en": 0.5}}
__all__ = ["use_checkpoints"]


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint (4-word shingles) and near-copy group (4 bits) of every document."""
    return neardup.near_duplicates(read_table(spark, tables, "documents"), shingle_words=4, max_distance=4)


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the plain spans, and all spans."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs)
    count = lambda kind: F.size(F.filter("_plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(personal.span_list(F.col("_plain")), 256).alias("base_sha256"),
        personal.span_list(F.col("_spans")).alias("spans"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id; the language field never learns from it."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % LEARN_FOLDS == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document by a field learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    field = language.train(docs.where(~held_out()))
    return language.identify(docs, field).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 1024 tokens, with a checksum per piece."""
    return pack_corpus(spark, read_table(spark, tables, "documents"), tables)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Sampling probability of every document, and whether it is drawn, for the target mix."""
    docs = read_table(spark, tables, "documents")
    docs = docs.select("doc_id", "source", "lang", mixing.topic(F.col("text")).alias("topic"), mixing.count_words(F.col("text")).alias("tokens"), F.xxhash64("text").alias("text_hash"))
    cells = mixing.calibrate(docs, MARGINS, "tokens", SHARES)
    found = mixing.with_probability(docs, MARGINS, cells)
    return found.withColumn("kept", mixing.drawn(F.col("probability"), "doc_id", "text_hash")).drop("text_hash")


def supervised_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality features of every document and the verdict of weak supervision.

    Texts under 50 words, or with more than half of their words in repeated
    three-word windows, fail outright.
    """
    found = quality.judge(read_table(spark, tables, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select(
        "doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "votes", "p_good"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    found = html.extract(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), count=5, factor=1.1)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations given as one row per turn (``conv_id, turn, role, text``), formatted and read back.

    Turns of equal number are ordered by role and text. The digests are taken from
    the formatted text, not from the input.
    """
    told = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    records = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(told)).alias("messages"))
    done = chat.format_turns(chat.canonical_turns(records, chat.LAYOUTS))
    back = done.withColumns({"back": chat.read_turns(F.col("formatted")), "loss": chat.loss_text(F.col("formatted"), F.col("loss_spans"))})
    whole = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def language_model_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, with per-language thresholds."""
    trusted = read_table(spark, tables, "labels").where("quality = 1").select("doc_id")
    return perplexity.score(read_table(spark, tables, "documents"), trusted)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of every embedding of 64 components: 16 centroids, three rounds, whole numbers."""
    return clusters.clustered(read_table(spark, tables, "embeddings").select("vec_id", "embedding"), count=16, components=64, rounds=3)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their distinct three-word shingles."""
    return jaccard.similar_documents(read_table(spark, tables, "documents"), shingle_words=3, percent=90)


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language."""
    counts = phrases.phrase_counts(read_table(spark, tables, "documents"), max_words=3, least=10)
    return phrases.collocations(counts, top=2000, absorbed_percent=50)


# Stages of the corpus pipeline: each takes (spark, docs, tables) and all but the last return documents.


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with a letter in their text, with ``lang`` set to its language.

    Where no document says its language there is nothing to learn from, and ``lang`` is ``und``.
    """
    field = language.train(docs)
    return language.with_language(docs.where(F.col("text").rlike(r"\p{L}")), field)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of near copies."""
    return neardup.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data in the texts replaced by its kind."""
    return personal.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """A sample of the documents whose tokens follow the target shares."""
    text = F.col("text")
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), "source", "lang", mixing.topic(text).alias("topic"), mixing.count_words(text).alias("tokens")
    )
    cells = mixing.calibrate(rows, MARGINS, "tokens", SHARES)
    found = mixing.with_probability(rows, MARGINS, cells)
    return found.where(mixing.drawn(F.col("probability"), "row.doc_id", "row.text")).select("row.*")


def pack_corpus(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of all documents with their place in sequences of 1024 tokens."""
    pieces = packing.tokenised_pieces(docs, os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENS)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, SEQUENCE_TOKENS)
